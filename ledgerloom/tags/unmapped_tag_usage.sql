SELECT tag, count(DISTINCT ticker) AS companies,
    count(DISTINCT (ticker, accn)) FILTER (accn IS NOT NULL) AS filings,
    count(DISTINCT point_id) AS datapoint_count, min(fy) AS first_fy, max(fy) AS last_fy,
    rank() OVER (ORDER BY count(DISTINCT ticker) DESC) AS usage_rank
FROM datapoints ANTI JOIN {{normalize/tag_priorities}} USING (tag)
WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND form = '10-K'
GROUP BY tag
