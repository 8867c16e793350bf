-- One value per ticker, tag and period, as first filed in an annual or quarterly report.
SELECT ticker, tag, start_date, end_date, span, val
FROM {{functions/dated_datapoints}}
WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND form IN ('10-K', '10-Q') AND val IS NOT NULL
    AND span IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, tag, start_date, end_date ORDER BY filed NULLS LAST, point_id
) = 1
