WITH factors AS (
    SELECT ticker, fiscal_year, net_income / total_revenue AS m, total_revenue / total_assets AS t,
        total_assets / total_equity AS e
    FROM {{operators/company_years}}
    WHERE total_revenue > 0 AND total_assets > 0 AND total_equity > 0 AND net_income IS NOT NULL
), earlier AS (
    SELECT ticker, fiscal_year + 1 AS fiscal_year, m AS m0, t AS t0, e AS e0 FROM factors
)
SELECT ticker, company_name, subsector, fiscal_year, m * t * e AS return_on_equity,
    m AS net_margin, t AS asset_turnover, e AS equity_multiplier,
    (m - m0) * (t0 * e0 + (t0 + t) * (e0 + e) + t * e) / 6 AS net_margin_effect,
    (t - t0) * (m0 * e0 + (m0 + m) * (e0 + e) + m * e) / 6 AS asset_turnover_effect,
    (e - e0) * (m0 * t0 + (m0 + m) * (t0 + t) + m * t) / 6 AS equity_multiplier_effect
FROM factors JOIN dim_company USING (ticker) LEFT JOIN earlier USING (ticker, fiscal_year)
