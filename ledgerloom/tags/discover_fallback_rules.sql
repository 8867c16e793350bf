WITH lone_tags AS MATERIALIZED (
    SELECT DISTINCT statement_type || '/' || tag AS line_item, statement_type, [tag] AS tags
    FROM (SELECT DISTINCT tag FROM datapoints), tag_map
), figures AS MATERIALIZED (
    SELECT ticker, fiscal_year, statement_type, source_tag AS tag, value
    FROM (WITH tag_map AS (FROM lone_tags) FROM {{normalize/resolve_annual}})
    JOIN lone_tags USING (line_item)
), items AS MATERIALIZED (
    FROM {{normalize/resolve_annual}}
), results AS (
    SELECT ticker, fiscal_year, statement_type, a.tag AS tag_a, operator, b.tag AS tag_b,
        if(operator = '+', a.value + b.value, a.value - b.value) AS result,
        a.value <> 0 AND b.value <> 0 AS has_amounts
    FROM figures a JOIN figures b USING (ticker, fiscal_year, statement_type),
        (VALUES ('+'), ('-')) AS operators (operator)
    WHERE if(operator = '+', a.tag < b.tag, a.tag <> b.tag)
), matches AS MATERIALIZED (
    SELECT line_item, statement_type, tag_a, operator, tag_b, count(*) AS matched,
        count(DISTINCT ticker) AS companies
    FROM results
    JOIN (items JOIN tag_map USING (line_item)) USING (ticker, fiscal_year, statement_type)
    WHERE has_amounts AND value <> 0 AND result = value AND NOT tags && [tag_a, tag_b]
    GROUP BY ALL
    HAVING companies >= 3
)
SELECT line_item, tag_a, operator, tag_b, count(*) FILTER (has_amounts AND value <> 0) AS tested,
    matched, companies, count(*) FILTER (value IS NULL) AS gaps_filled
FROM matches JOIN results USING (statement_type, tag_a, operator, tag_b)
LEFT JOIN items USING (ticker, fiscal_year, line_item)
GROUP BY ALL
HAVING 2 * matched >= tested
