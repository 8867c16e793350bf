WITH gaps AS (
    SELECT *,
        fiscal_year - row_number() OVER (PARTITION BY ticker, line_item ORDER BY fiscal_year) AS run
    FROM fact_financials WHERE value IS NULL
), runs AS (
    SELECT ticker, line_item, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
    FROM gaps GROUP BY ticker, line_item, run
)
SELECT ticker, line_item, first_year, last_year, last_year - first_year + 1 AS gap_years,
    max(fiscal_year) FILTER (value IS NOT NULL AND fiscal_year < first_year) AS last_value_year,
    min(fiscal_year) FILTER (value IS NOT NULL AND fiscal_year > last_year) AS next_value_year
FROM runs JOIN fact_financials USING (ticker, line_item)
GROUP BY ticker, line_item, first_year, last_year
