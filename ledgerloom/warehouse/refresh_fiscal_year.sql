WITH refreshed AS (
    FROM fact_financials WHERE fiscal_year <> 2023
    UNION ALL BY NAME
    FROM {{warehouse/known_rows}} WHERE fiscal_year = 2023
    QUALIFY row_number() OVER (PARTITION BY ticker, line_item ORDER BY row_id) = 1
)
SELECT fiscal_year, line_item, count(*) AS fact_rows, count(*) - count(value) AS null_values,
    sum(value) AS value_sum
FROM refreshed GROUP BY ALL
