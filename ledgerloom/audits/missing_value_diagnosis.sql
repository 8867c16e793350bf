WITH grid AS (
    SELECT *, unnest((SELECT list(line_item) FROM tag_map)) AS line_item
    FROM (SELECT DISTINCT ticker, unnest(range(2019, 2024))::INT AS fiscal_year FROM datapoints)
), tagged AS (
    SELECT *, unit = 'USD' AND form = '10-K' AS is_annual,
        statement_type = 'balance_sheet' OR span BETWEEN 330 AND 380 AS fits
    FROM {{functions/dated_datapoints}} JOIN {{normalize/tag_priorities}} USING (tag)
    WHERE taxonomy = 'us-gaap'
)
SELECT ticker, fiscal_year, line_item,
    CASE WHEN count(tag) = 0 THEN 'tag'
        WHEN count(*) FILTER (unit = 'USD') = 0 THEN 'unit'
        WHEN count(*) FILTER (is_annual) = 0 THEN 'form'
        WHEN count(*) FILTER (is_annual AND fy = fiscal_year) = 0 THEN 'year'
        ELSE 'span' END AS reason,
    max(fy) FILTER (is_annual) AS last_reported_fy
FROM grid LEFT JOIN tagged USING (ticker, line_item)
GROUP BY ticker, fiscal_year, line_item
HAVING count(*) FILTER (is_annual AND fy = fiscal_year AND fits) = 0
