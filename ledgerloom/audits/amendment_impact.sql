WITH amendment AS (
    FROM {{normalize/mapped_datapoints}}
    WHERE form = '10-K/A' AND fy BETWEEN 2019 AND 2023
    QUALIFY row_number() OVER (
        PARTITION BY ticker, fy, line_item
        ORDER BY priority, end_date DESC NULLS LAST, filed DESC NULLS LAST, point_id
    ) = 1
)
SELECT ticker, fiscal_year, line_item, winner.val AS original_value, amendment.val AS amended_value,
    amendment.val - winner.val AS difference, amendment.accn AS amendment_accn
FROM amendment LEFT JOIN {{normalize/annual_winners}} winner USING (ticker, fiscal_year, line_item)
WHERE amendment.val IS NOT NULL AND amendment.val IS DISTINCT FROM winner.val
