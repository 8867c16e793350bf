SELECT date_trunc('week', received_at)::DATE AS week_start, coalesce(form, 'UNKNOWN') AS form,
    count(*) AS datapoint_count,
    count(DISTINCT (ticker, accn)) FILTER (accn IS NOT NULL) AS filings,
    count(DISTINCT ticker) AS companies,
    count(*) FILTER (received_at::DATE - filed_date > 7) AS late_count
FROM {{functions/dated_datapoints}} GROUP BY ALL
