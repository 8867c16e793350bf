WITH dates AS (
    SELECT last_day(unnest(range(DATE '2019-03-01', DATE '2024-01-01', INTERVAL 3 MONTH)))
        AS as_of_date
)
SELECT ticker, line_item, as_of_date, val AS value, tag AS source_tag, end_date, filed_date
FROM {{normalize/mapped_datapoints}} JOIN dates ON filed_date <= as_of_date
WHERE form IN ('10-K', '10-K/A') AND val IS NOT NULL AND end_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, line_item, as_of_date
    ORDER BY end_date DESC, filed_date DESC, priority, point_id
) = 1
