WITH grid AS (
    SELECT *, unnest((SELECT list(line_item) FROM tag_map)) AS line_item
    FROM (SELECT ticker, unnest(range(2019, 2024))::INT AS fiscal_year FROM dim_company)
)
SELECT ticker, fiscal_year, line_item, value, coalesce(facts.source_tag, 'MISSING') AS source_tag,
    facts.source_tag IS NOT NULL AS was_stored
FROM grid LEFT JOIN fact_financials facts USING (ticker, fiscal_year, line_item)
