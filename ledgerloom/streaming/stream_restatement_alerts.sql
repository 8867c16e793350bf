SELECT point_id, ticker, tag, start_date, end_date, val,
    lag(point_id) OVER arrivals AS previous_point_id, lag(val) OVER arrivals AS previous_val
FROM {{normalize/figure_datapoints}}
WINDOW arrivals AS (PARTITION BY ticker, tag, start_date, end_date ORDER BY received_at, point_id)
QUALIFY val <> previous_val
