WITH computed AS (
    SELECT ticker, fiscal_year, list(line_item ORDER BY line_item) AS names
    FROM fact_financials WHERE source_tag LIKE 'COMPUTED:%' GROUP BY ALL
)
SELECT ticker, company_name, subsector, wide.* EXCLUDE (ticker, items),
    coalesce(names, []) AS computed_items
FROM {{operators/company_years}} wide
JOIN dim_company USING (ticker)
LEFT JOIN computed USING (ticker, fiscal_year)
