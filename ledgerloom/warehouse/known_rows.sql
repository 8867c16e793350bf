-- The well-formed statement rows of companies and line items that the warehouse knows.
FROM {{warehouse/well_formed_rows}}
SEMI JOIN dim_company USING (ticker)
SEMI JOIN tag_map USING (line_item)
