SELECT ticker, fiscal_year, line_item, value, source_tag, company_name, subsector, statement_type,
    coalesce(display_name, line_item) AS display_name
FROM {{warehouse/well_formed_rows}}
JOIN {{warehouse/admitted_companies}} USING (ticker)
JOIN tag_map USING (line_item)
QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year, line_item ORDER BY row_id) = 1
