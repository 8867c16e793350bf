WITH trials AS (
    SELECT line_item, fiscal_year, value,
        CASE line_item
            WHEN 'gross_profit' THEN total_revenue - cost_of_revenue
            WHEN 'operating_income'
                THEN gross_profit - research_and_development_expense - sga_expense
        END - value AS miss
    FROM {{audits/classified_facts}} JOIN {{operators/company_years}} USING (ticker, fiscal_year)
    WHERE provenance = 'direct' AND miss IS NOT NULL
)
SELECT line_item, fiscal_year, count(*) AS compared, count(*) FILTER (miss = 0) AS matched,
    count(*) FILTER (miss > 0) AS overstated, count(*) FILTER (miss < 0) AS understated,
    quantile_cont(abs(miss / nullif(value, 0)), 0.9) AS p90_relative_error
FROM trials GROUP BY ALL
