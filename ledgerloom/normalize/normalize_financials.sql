WITH tags AS (
    FROM {{normalize/tag_priorities}}
    UNION ALL SELECT 'LiabilitiesNoncurrent', 'balance_sheet', 'LiabilitiesNoncurrent', 1
), dated AS (
    SELECT *,
        try_cast(regexp_extract(period_start, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS start_date,
        try_cast(regexp_extract(period_end, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS end_date
    FROM {{ingest/flatten_facts}}
    WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND form = '10-K'
), reported AS (
    SELECT ticker, fy AS fiscal_year, line_item, val AS value, tag AS source_tag
    FROM dated JOIN tags USING (tag)
    WHERE statement_type = 'balance_sheet' OR end_date - start_date BETWEEN 330 AND 380
    QUALIFY val IS NOT NULL AND row_number() OVER (
        PARTITION BY ticker, fy, line_item
        ORDER BY priority, end_date DESC NULLS LAST, filed NULLS LAST, pos
    ) = 1
), grid AS (
    SELECT ticker, fiscal_year, unnest((SELECT list(line_item) FROM tag_map)) AS line_item
    FROM (
        SELECT ticker, unnest(range(2019, 2024))::INT AS fiscal_year
        FROM {{ingest/land_raw_documents}} WHERE status = 'parsed'
    )
)
SELECT statement_type, ticker, fiscal_year, line_item, value,
    coalesce(source_tag, 'MISSING') AS source_tag
FROM grid
JOIN tag_map USING (line_item)
LEFT JOIN (FROM reported UNION ALL FROM {{normalize/computed_values}})
    USING (ticker, fiscal_year, line_item)
