WITH cells AS (
    SELECT DISTINCT tag, (ticker, accn, unit, period_start, period_end, val) AS cell
    FROM datapoints
    WHERE taxonomy = 'us-gaap' AND accn IS NOT NULL AND period_end IS NOT NULL AND val <> 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS size FROM cells
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_cells,
    a.size AS cells_a, b.size AS cells_b
FROM sized a JOIN sized b ON a.cell IS NOT DISTINCT FROM b.cell AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.size, b.size
HAVING count(*) >= 3 AND 20 * count(*) >= least(a.size, b.size)
