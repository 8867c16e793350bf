WITH pairs AS (
    SELECT *,
        CASE WHEN taxonomy <> 'us-gaap' THEN 'taxonomy'
            WHEN unit <> 'USD' THEN 'unit'
            WHEN form IS DISTINCT FROM '10-K' THEN 'form'
            WHEN (fy BETWEEN 2019 AND 2023) IS NOT TRUE THEN 'year'
            WHEN statement_type <> 'balance_sheet' AND (span BETWEEN 330 AND 380) IS NOT TRUE
                THEN 'span'
        END AS rejection
    FROM {{functions/dated_datapoints}} JOIN {{normalize/tag_priorities}} USING (tag)
)
SELECT line_item,
    CASE WHEN rejection IS NOT NULL THEN rejection
        WHEN pairs.point_id = winner.point_id THEN 'won'
        WHEN pairs.priority <> winner.priority THEN 'lost_tag'
        WHEN pairs.end_date IS DISTINCT FROM winner.end_date THEN 'lost_period'
        WHEN pairs.filed IS DISTINCT FROM winner.filed THEN 'lost_filed'
        ELSE 'lost_order' END AS outcome,
    count(*) AS datapoint_count
FROM pairs LEFT JOIN {{normalize/annual_winners}} winner USING (ticker, fy, line_item)
GROUP BY ALL
