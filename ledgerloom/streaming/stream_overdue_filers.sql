WITH days AS (
    SELECT DISTINCT ticker, min(received_at)::DATE AS last_filing_day
    FROM datapoints WHERE form = '10-K' AND accn IS NOT NULL GROUP BY ticker, accn
), gaps AS (
    SELECT *, last_filing_day + 380 AS due_day,
        lead(last_filing_day) OVER (PARTITION BY ticker ORDER BY last_filing_day) AS next_filing_day
    FROM days
)
SELECT gaps.*, (coalesce(next_filing_day, today) - due_day)::INT AS days_overdue,
    if(next_filing_day IS NULL, 'open', 'closed') AS status
FROM gaps, (SELECT max(received_at)::DATE AS today FROM datapoints)
WHERE days_overdue > 0
