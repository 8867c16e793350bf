-- One row per company-year with a column per standard item; `items` lists the rows that it has.
SELECT *
FROM (SELECT ticker, fiscal_year, line_item, value FROM fact_financials)
PIVOT (max(value) FOR line_item IN (
    'total_revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'net_income',
    'research_and_development_expense', 'sga_expense', 'diluted_eps', 'total_assets',
    'total_liabilities', 'total_equity', 'cash_and_equivalents', 'current_assets',
    'current_liabilities', 'total_debt_long_term', 'operating_cash_flow', 'investing_cash_flow',
    'financing_cash_flow', 'capital_expenditures', 'depreciation_and_amortization'
) GROUP BY ticker, fiscal_year)
JOIN (
    SELECT ticker, fiscal_year, list(line_item) AS items FROM fact_financials GROUP BY ALL
) USING (ticker, fiscal_year)
