SELECT ticker, company_name, subsector, fiscal_year, operating_cash_flow, capital_expenditures,
    net_income, operating_cash_flow - capital_expenditures AS free_cash_flow,
    round((free_cash_flow / nullif(total_revenue, 0))::DECIMAL(38, 13), 4)::DOUBLE AS fcf_margin,
    round((operating_cash_flow / nullif(net_income, 0))::DECIMAL(38, 13), 4)::DOUBLE
        AS cash_flow_quality_ratio
FROM {{operators/company_years}} JOIN dim_company USING (ticker)
WHERE items && ['operating_cash_flow', 'capital_expenditures', 'net_income', 'total_revenue']
ORDER BY ticker, fiscal_year
