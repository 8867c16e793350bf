WITH keyed AS (
    SELECT 'roster' AS table_name, entry_id AS record_id, [ticker] AS key
    FROM roster WHERE ticker <> ''
    UNION ALL
    SELECT 'statement_rows', row_id, [ticker, fiscal_year, line_item]
    FROM statement_rows WHERE ticker <> '' AND fiscal_year <> '' AND line_item <> ''
)
SELECT table_name, record_id, min(record_id) OVER same_key AS first_id,
    count(*) OVER same_key AS copies
FROM keyed
WINDOW same_key AS (PARTITION BY key)
QUALIFY copies > 1
