SELECT ticker, tag, fy AS fiscal_year, point_id, val, start_date, end_date, filed, accn
FROM {{functions/dated_datapoints}}
WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND form = '10-K' AND fy BETWEEN 2019 AND 2023
    AND span BETWEEN 330 AND 380
QUALIFY row_number() OVER (
    PARTITION BY ticker, tag, fy ORDER BY end_date DESC, filed NULLS LAST, point_id
) = 1
