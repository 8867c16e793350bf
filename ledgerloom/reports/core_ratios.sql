WITH rounded AS (
    SELECT ticker, fiscal_year,
        round(COLUMNS(* EXCLUDE (ticker, fiscal_year))::DECIMAL(38, 13), 4)::DOUBLE
    FROM {{functions/company_ratios}}
)
SELECT ticker, company_name, subsector, fiscal_year, gross_margin, operating_margin, net_margin,
    return_on_equity, return_on_assets, current_ratio,
    current_assets - current_liabilities AS working_capital, debt_to_equity, debt_to_assets
FROM {{operators/company_years}}
JOIN rounded USING (ticker, fiscal_year)
JOIN dim_company USING (ticker)
WHERE items && ['total_revenue', 'gross_profit', 'operating_income', 'net_income', 'total_equity',
    'total_assets', 'current_assets', 'current_liabilities', 'total_debt_long_term']
ORDER BY ticker, fiscal_year
