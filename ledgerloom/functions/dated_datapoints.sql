-- Each distinct datapoint with its three dates, null where the text is no valid date.
SELECT *, end_date - start_date AS span
FROM (
    SELECT DISTINCT *,
        try_cast(regexp_extract(period_start, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS start_date,
        try_cast(regexp_extract(period_end, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS end_date,
        try_cast(regexp_extract(filed, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS filed_date
    FROM datapoints
)
