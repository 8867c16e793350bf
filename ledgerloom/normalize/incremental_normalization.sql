WITH earlier AS (
    FROM raw_documents WHERE landed_at < TIMESTAMP '2025-01-01'
), old AS (
    WITH raw_documents AS (FROM earlier) FROM {{normalize/normalize_financials}}
), new AS {{normalize/normalize_financials}}
SELECT ticker, fiscal_year, line_item,
    CASE WHEN old.source_tag IS NULL THEN 'inserted' WHEN new.source_tag IS NULL THEN 'deleted'
        ELSE 'updated' END AS action,
    old.value AS old_value, old.source_tag AS old_source_tag,
    new.value AS new_value, new.source_tag AS new_source_tag
FROM old FULL JOIN new USING (ticker, fiscal_year, line_item)
WHERE old.value IS DISTINCT FROM new.value OR old.source_tag IS DISTINCT FROM new.source_tag
