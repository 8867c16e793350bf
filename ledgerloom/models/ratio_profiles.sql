-- Four ratios, each held within -1..1, for the company-years that have them all.
WITH ratios AS (
    SELECT ticker, fiscal_year, gross_profit / total_revenue AS gross_margin,
        net_income / total_revenue AS net_margin,
        operating_cash_flow / total_revenue AS cash_flow_margin,
        total_equity / total_assets AS equity_ratio
    FROM {{operators/company_years}}
    WHERE total_revenue > 0 AND total_assets > 0
)
SELECT ticker, fiscal_year, least(greatest(COLUMNS('margin|ratio'), -1), 1)
FROM ratios WHERE COLUMNS(*) IS NOT NULL
