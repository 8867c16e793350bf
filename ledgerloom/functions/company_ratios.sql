-- The unrounded core ratios of every company-year.
SELECT ticker, fiscal_year,
    gross_profit / nullif(total_revenue, 0) AS gross_margin,
    operating_income / nullif(total_revenue, 0) AS operating_margin,
    net_income / nullif(total_revenue, 0) AS net_margin,
    net_income / nullif(total_equity, 0) AS return_on_equity,
    net_income / nullif(total_assets, 0) AS return_on_assets,
    current_assets / nullif(current_liabilities, 0) AS current_ratio,
    total_debt_long_term / nullif(total_equity, 0) AS debt_to_equity,
    total_debt_long_term / nullif(total_assets, 0) AS debt_to_assets
FROM {{operators/company_years}}
