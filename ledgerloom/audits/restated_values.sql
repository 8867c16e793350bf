SELECT ticker, tag, start_date, end_date,
    first(val ORDER BY filed_date, point_id) AS first_val, min(filed_date) AS first_filed,
    last(val ORDER BY filed_date, point_id) AS latest_val, max(filed_date) AS latest_filed,
    latest_val - first_val AS difference, count(DISTINCT val) AS distinct_values
FROM {{normalize/figure_datapoints}}
WHERE filed_date IS NOT NULL
GROUP BY ticker, tag, start_date, end_date
HAVING latest_val <> first_val
