WITH ends AS (
    SELECT ticker, fiscal_year, end_date AS year_end, count(*) AS items_agreeing
    FROM {{normalize/annual_winners}}
    WHERE end_date IS NOT NULL
    GROUP BY ticker, fiscal_year, end_date
    QUALIFY row_number() OVER (
        PARTITION BY ticker, fiscal_year ORDER BY count(*) DESC, end_date DESC
    ) = 1
)
SELECT this.*, (this.year_end - earlier.year_end)::INT AS days_since_prior_end,
    days_since_prior_end NOT BETWEEN 358 AND 372 AS is_shifted
FROM ends this
LEFT JOIN ends earlier ON earlier.ticker = this.ticker
    AND earlier.fiscal_year = this.fiscal_year - 1
