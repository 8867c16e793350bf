WITH periods AS (
    FROM {{periods/first_reported_periods}} WHERE span > 0
), quarters AS (
    SELECT ticker, tag, end_date AS quarter_end, start_date AS quarter_start, val AS value,
        false AS is_derived, start_date
    FROM periods WHERE span BETWEEN 80 AND 100
    UNION ALL
    SELECT ticker, tag, end_date, lag(end_date) OVER same_start + 1,
        val - lag(val) OVER same_start, true, start_date
    FROM periods
    WINDOW same_start AS (PARTITION BY ticker, tag, start_date ORDER BY end_date)
    QUALIFY end_date - lag(end_date) OVER same_start BETWEEN 80 AND 100
)
SELECT * EXCLUDE (start_date)
FROM quarters
QUALIFY row_number() OVER (
    PARTITION BY ticker, tag, quarter_end ORDER BY is_derived, quarter_start DESC, start_date
) = 1
