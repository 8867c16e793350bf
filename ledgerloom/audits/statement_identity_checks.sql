WITH wide AS {{operators/company_years}},
checks AS (
    SELECT ticker, fiscal_year, 'balance' AS check_name, total_assets AS reported,
        total_liabilities + total_equity AS expected
    FROM wide
    UNION ALL
    SELECT this.ticker, this.fiscal_year, 'cash', this.cash_and_equivalents,
        earlier.cash_and_equivalents + this.operating_cash_flow + this.investing_cash_flow
            + this.financing_cash_flow
    FROM wide this
    JOIN wide earlier ON earlier.ticker = this.ticker AND earlier.fiscal_year = this.fiscal_year - 1
)
SELECT *, reported - expected AS gap, gap / nullif(abs(reported), 0) AS relative_gap
FROM checks WHERE reported <> expected
