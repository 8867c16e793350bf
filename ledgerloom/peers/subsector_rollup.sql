WITH earlier AS (
    SELECT ticker, fiscal_year + 1 AS fiscal_year, value AS prior_revenue
    FROM fact_financials WHERE line_item = 'total_revenue'
), members AS (
    SELECT fiscal_year, unnest(['subsector', 'all']) AS group_kind,
        unnest([subsector, '']) AS subsector, total_revenue AS revenue, net_income, prior_revenue
    FROM {{operators/company_years}}
    JOIN dim_company USING (ticker)
    LEFT JOIN earlier USING (ticker, fiscal_year)
    WHERE total_revenue IS NOT NULL
)
SELECT fiscal_year, group_kind, subsector, count(*) AS companies, sum(revenue) AS total_revenue,
    sum(net_income) / nullif(sum(revenue) FILTER (net_income IS NOT NULL), 0) AS pooled_net_margin,
    (sum(revenue) FILTER (prior_revenue IS NOT NULL) - sum(prior_revenue))
        / nullif(sum(prior_revenue), 0) AS like_for_like_growth
FROM members GROUP BY ALL
