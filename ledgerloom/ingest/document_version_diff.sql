WITH contents AS (
    SELECT landing_id,
        list(DISTINCT (taxonomy, tag, unit, period_start, period_end, val, accn, fy, form, filed))
            AS points
    FROM {{ingest/landed_datapoints}} GROUP BY landing_id
), versions AS (
    SELECT landing_id, file_name, lag(landing_id) OVER downloads AS previous_landing_id,
        coalesce(points, []) AS new, coalesce(lag(points) OVER downloads, []) AS old
    FROM {{ingest/sound_landings}} LEFT JOIN contents USING (landing_id)
    WINDOW downloads AS (PARTITION BY file_name ORDER BY landed_at, landing_id)
)
SELECT landing_id, file_name, previous_landing_id,
    len(new) - len(list_intersect(new, old)) AS added,
    len(old) - len(list_intersect(new, old)) AS removed,
    len(list_intersect(new, old)) AS kept
FROM versions
WHERE previous_landing_id IS NOT NULL
