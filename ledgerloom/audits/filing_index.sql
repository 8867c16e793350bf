SELECT ticker, accn, min(form) AS form, min(fy) AS fy, min(dated.filed_date) AS filed_date,
    max(end_date) FILTER (taxonomy = 'us-gaap') AS report_end,
    (min(dated.filed_date) - report_end)::INT AS lag_days,
    count(*) AS datapoint_count, count(DISTINCT tag) AS tag_count
FROM {{functions/dated_datapoints}} dated
WHERE accn IS NOT NULL
GROUP BY ticker, accn
