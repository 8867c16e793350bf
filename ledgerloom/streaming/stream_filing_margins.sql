SELECT ticker, accn, start_date, end_date,
    first(val ORDER BY priority, point_id) FILTER (line_item = 'total_revenue') AS total_revenue,
    first(val ORDER BY priority, point_id) FILTER (line_item = 'net_income') AS net_income,
    net_income / nullif(total_revenue, 0) AS net_margin
FROM {{functions/dated_datapoints}} JOIN {{normalize/tag_priorities}} USING (tag)
WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND accn IS NOT NULL AND val IS NOT NULL
    AND span IS NOT NULL
GROUP BY ticker, accn, start_date, end_date
HAVING total_revenue IS NOT NULL AND net_income IS NOT NULL
