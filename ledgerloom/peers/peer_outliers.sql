SELECT ticker, fiscal_year, metric, subsector, ratio AS margin,
    median(ratio) OVER peers AS peer_median, mad(ratio) OVER peers AS peer_mad,
    (ratio - peer_median) / nullif(peer_mad, 0) AS score
FROM {{peers/peer_ratios}}
WHERE metric IN ('gross_margin', 'net_margin')
WINDOW peers AS (PARTITION BY metric, subsector, fiscal_year)
QUALIFY round(abs(score), 10) > 5
