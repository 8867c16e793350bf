WITH RECURSIVE yearly AS (
    SELECT ticker, fiscal_year, total_revenue, net_income / nullif(total_revenue, 0) AS margin,
        operating_cash_flow - capital_expenditures AS free_cash
    FROM {{operators/company_years}}
), streaks AS (
    SELECT ticker, fiscal_year, total_revenue, 0 AS years FROM yearly
    UNION ALL
    SELECT ticker, yearly.fiscal_year, yearly.total_revenue, years + 1
    FROM streaks JOIN yearly USING (ticker)
    WHERE yearly.fiscal_year = streaks.fiscal_year + 1
        AND yearly.total_revenue > streaks.total_revenue
)
SELECT ticker, fiscal_year, (count(margin) OVER frame)::INT AS margin_years,
    avg(margin) OVER frame AS avg_net_margin,
    if(count(free_cash) OVER frame = 3, sum(free_cash) OVER frame, NULL) AS free_cash_flow_3y,
    growth_streak
FROM yearly
JOIN (SELECT ticker, fiscal_year, max(years) AS growth_streak FROM streaks GROUP BY ALL)
    USING (ticker, fiscal_year)
WINDOW frame AS (PARTITION BY ticker ORDER BY fiscal_year RANGE 2 PRECEDING)
