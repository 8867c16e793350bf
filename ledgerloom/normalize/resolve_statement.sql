WITH reported AS {{normalize/reported_values}},
grid AS (
    SELECT *, unnest((SELECT list(line_item) FROM tag_map)) AS line_item
    FROM (SELECT DISTINCT ticker, fiscal_year FROM {{normalize/annual_winners}}
        UNION SELECT ticker, fiscal_year FROM {{normalize/resolve_instant}})
)
SELECT statement_type, ticker, fiscal_year, line_item, value,
    coalesce(source_tag, 'MISSING') AS source_tag
FROM grid
JOIN tag_map USING (line_item)
LEFT JOIN (FROM reported UNION ALL FROM {{normalize/computed_values}})
    USING (ticker, fiscal_year, line_item)
