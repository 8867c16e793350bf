SELECT column_name, item, count(*) AS approx_rows
FROM datapoints UNPIVOT (item FOR column_name IN (ticker, tag))
GROUP BY column_name, item
HAVING 100 * count(*) >= (SELECT count(*) FROM datapoints)
