SELECT ticker, fiscal_year, total_revenue, net_income, gross_profit, cost_of_revenue,
    operating_income, research_and_development_expense, sga_expense, operating_cash_flow,
    capital_expenditures
FROM {{operators/company_years}}
