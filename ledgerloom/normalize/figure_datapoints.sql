-- Dollar amounts with a readable period. An instant starts on the day that it ends.
SELECT * REPLACE (coalesce(start_date, end_date) AS start_date)
FROM {{functions/dated_datapoints}} dated
WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND val IS NOT NULL AND end_date IS NOT NULL
    AND (period_start IS NULL OR dated.start_date IS NOT NULL)
