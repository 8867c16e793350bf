WITH financials AS {{reports/company_year_financials}},
ends AS (
    SELECT ticker, nullif(max(fiscal_year) - min(fiscal_year), 0) AS years,
        arg_max_null(total_revenue, fiscal_year)
            / nullif(arg_min_null(total_revenue, fiscal_year), 0) AS overall
    FROM financials GROUP BY ticker
)
SELECT financials.*, company_name, subsector, gross_margin, net_margin,
    operating_cash_flow - capital_expenditures AS free_cash_flow,
    free_cash_flow / nullif(total_revenue, 0) AS fcf_margin,
    operating_cash_flow / nullif(net_income, 0) AS cash_flow_quality_ratio,
    total_revenue / nullif(lag(total_revenue) OVER history, 0) - 1 AS revenue_yoy_growth,
    net_income / nullif(lag(net_income) OVER history, 0) - 1 AS net_income_yoy_growth,
    if(overall > 0 OR (overall < 0 AND years = 1), overall ** (1 / years) - 1, NULL)
        AS revenue_cagr_5yr
FROM financials
JOIN {{functions/company_ratios}} USING (ticker, fiscal_year)
JOIN dim_company USING (ticker)
JOIN ends USING (ticker)
WINDOW history AS (PARTITION BY ticker ORDER BY fiscal_year)
