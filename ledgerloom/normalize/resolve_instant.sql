SELECT ticker, tag, fy AS fiscal_year, point_id, val, end_date, filed, accn
FROM {{functions/dated_datapoints}}
WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND form = '10-K' AND fy BETWEEN 2019 AND 2023
    AND (tag = 'LiabilitiesNoncurrent'
        OR tag IN (SELECT unnest(tags) FROM tag_map WHERE statement_type = 'balance_sheet'))
QUALIFY row_number() OVER (
    PARTITION BY ticker, tag, fy ORDER BY end_date DESC NULLS LAST, filed NULLS LAST, point_id
) = 1
