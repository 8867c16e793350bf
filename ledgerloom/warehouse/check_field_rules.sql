WITH fields AS (
    SELECT 'roster' AS table_name, entry_id AS record_id, column_name, field
    FROM roster UNPIVOT INCLUDE NULLS (field FOR column_name IN (ticker, name, subsector))
    UNION ALL
    SELECT 'statement_rows', row_id, column_name, nullif(field, '')
    FROM statement_rows UNPIVOT INCLUDE NULLS (
        field FOR column_name IN (statement_type, ticker, fiscal_year, line_item, value, source_tag)
    )
), widths (column_name, width) AS (
    VALUES ('ticker', 10), ('name', 100), ('subsector', 50), ('line_item', 50), ('source_tag', 150)
)
SELECT table_name, record_id, column_name,
    CASE WHEN field IS NULL AND column_name <> 'value' THEN 'not_null'
        WHEN length(field) > width THEN 'length'
        WHEN column_name = 'statement_type'
            AND field NOT IN ('income_statement', 'balance_sheet', 'cash_flow_statement')
            THEN 'domain'
        WHEN column_name = 'fiscal_year'
            AND NOT (regexp_full_match(field, '\d{4}') AND field BETWEEN '2000' AND '2100')
            THEN 'domain'
        WHEN column_name = 'value' AND NOT regexp_full_match(field, '-?\d{1,15}(\.\d+)?')
            THEN 'number'
    END AS rule
FROM fields LEFT JOIN widths USING (column_name)
WHERE rule IS NOT NULL
