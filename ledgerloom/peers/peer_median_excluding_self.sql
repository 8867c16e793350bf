SELECT ticker, fiscal_year, subsector, gross_margin, count(gross_margin) OVER others AS peer_count,
    list_median(list(gross_margin) OVER others) AS peer_median
FROM {{functions/company_ratios}} JOIN dim_company USING (ticker)
WINDOW others AS (
    PARTITION BY subsector, fiscal_year
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
