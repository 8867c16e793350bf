WITH lines AS (
    SELECT ticker, count(*)::INT AS years_used, max(fiscal_year) AS last_year,
        regr_slope(ln(value), fiscal_year) AS slope,
        regr_intercept(ln(value), fiscal_year) AS intercept
    FROM fact_financials
    WHERE line_item = 'total_revenue' AND value > 0
    GROUP BY ticker HAVING count(*) >= 3
)
SELECT ticker, forecast_year, years_used, exp(slope) AS growth_factor,
    exp(intercept + slope * forecast_year) AS forecast_revenue
FROM (SELECT *, last_year + unnest([1, 2, 3]) AS forecast_year FROM lines)
