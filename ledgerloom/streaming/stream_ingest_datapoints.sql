SELECT received_at::DATE AS received_date,
    CASE WHEN val IS NULL THEN 'no_value'
        WHEN end_date IS NULL THEN 'bad_end'
        WHEN period_start IS NOT NULL AND start_date IS NULL THEN 'bad_start'
        ELSE 'clean' END AS status,
    count(*) AS datapoint_count
FROM {{functions/dated_datapoints}} GROUP BY ALL
