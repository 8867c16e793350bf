WITH members AS (
    SELECT subsector, fiscal_year,
        (row_number() OVER (peers ORDER BY value DESC, ticker))::INT AS revenue_rank,
        ticker, value AS total_revenue, value / sum(value) OVER peers AS revenue_share
    FROM fact_financials JOIN dim_company USING (ticker)
    WHERE line_item = 'total_revenue' AND value > 0
    WINDOW peers AS (PARTITION BY subsector, fiscal_year)
)
SELECT *, sum(revenue_share ** 2) OVER (PARTITION BY subsector, fiscal_year) AS concentration
FROM members
QUALIFY revenue_rank <= 5
