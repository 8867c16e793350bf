WITH sound AS (
    FROM {{warehouse/known_rows}}
    QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year, line_item ORDER BY row_id) = 1
), offer AS (
    SELECT count(*) AS offered, offered - (SELECT count(*) FROM sound) AS faults
    FROM statement_rows
), after_first AS (
    SELECT value FROM sound WHERE (SELECT faults = 0 FROM offer)
    UNION ALL
    SELECT value FROM fact_financials WHERE (SELECT faults > 0 FROM offer)
)
SELECT 1 AS attempt, (SELECT offered FROM offer) AS rows_offered,
    (SELECT faults FROM offer) AS rows_at_fault, (SELECT faults = 0 FROM offer) AS committed,
    count(*) AS facts_stored, coalesce(sum(value), 0) AS value_sum
FROM after_first
UNION ALL
SELECT 2, count(*), 0, true, count(*), coalesce(sum(value), 0) FROM sound
