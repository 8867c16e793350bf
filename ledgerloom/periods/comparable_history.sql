WITH RECURSIVE compared AS (
    SELECT winner.ticker, winner.fiscal_year, winner.line_item, winner.val AS value,
        first(earlier.val ORDER BY earlier.end_date DESC, earlier.point_id) AS comparative_value
    FROM {{normalize/annual_winners}} winner
    LEFT JOIN (FROM {{normalize/mapped_datapoints}} WHERE form = '10-K' AND val IS NOT NULL) earlier
        ON earlier.ticker = winner.ticker AND earlier.line_item = winner.line_item
        AND earlier.tag = winner.tag AND earlier.accn = winner.accn
        AND winner.end_date - earlier.end_date BETWEEN 330 AND 380
    WHERE winner.val IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, value::DOUBLE AS linked_value FROM compared
    QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY ticker, line_item)
    UNION ALL
    SELECT own.*, later.linked_value * later.comparative_value / nullif(later.value, 0)
    FROM compared own JOIN linked later USING (ticker, line_item)
    WHERE later.fiscal_year = own.fiscal_year + 1
)
SELECT own.*, (own.value - own.comparative_value) / nullif(own.comparative_value, 0) AS growth,
    linked_value
FROM compared own LEFT JOIN linked USING (ticker, fiscal_year, line_item)
