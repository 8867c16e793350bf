WITH periods AS (
    FROM {{normalize/annual_winners}}
    WHERE statement_type <> 'balance_sheet' AND val IS NOT NULL
    QUALIFY fy = min(fy) OVER (PARTITION BY ticker, line_item, end_date)
), days AS (
    SELECT ticker, line_item, start_date + unnest(range(span + 1))::INT AS day,
        val / (span + 1) AS daily
    FROM periods
)
SELECT ticker, line_item, year(day)::INT AS calendar_year, fsum(daily) AS value,
    count(*)::INT AS days_covered
FROM days GROUP BY ALL
