SELECT *,
    percent_rank() OVER (PARTITION BY metric, fiscal_year, subsector ORDER BY ratio)
        AS subsector_percentile,
    percent_rank() OVER (PARTITION BY metric, fiscal_year ORDER BY ratio) AS market_percentile
FROM {{peers/peer_ratios}}
