-- The winning datapoint of each ticker, fiscal year and line item.
SELECT *
FROM {{normalize/mapped_datapoints}}
WHERE form = '10-K' AND fy BETWEEN 2019 AND 2023
QUALIFY row_number() OVER (
    PARTITION BY ticker, fy, line_item
    ORDER BY priority, end_date DESC NULLS LAST, filed NULLS LAST, point_id
) = 1
