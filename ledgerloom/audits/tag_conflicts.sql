WITH other AS (
    FROM {{normalize/mapped_datapoints}}
    WHERE form = '10-K'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, fy, line_item, tag
        ORDER BY end_date DESC NULLS LAST, filed NULLS LAST, point_id
    ) = 1
)
SELECT ticker, fiscal_year, line_item, other.tag AS other_tag, winner.tag AS source_tag,
    winner.val AS value, other.val AS other_value, other.val - winner.val AS difference
FROM {{normalize/annual_winners}} winner JOIN other USING (ticker, fiscal_year, line_item, end_date)
WHERE other.val <> winner.val
