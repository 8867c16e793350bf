WITH RECURSIVE passes AS (
    SELECT subsector, fiscal_year, count(*) AS companies, 0 AS rounds, list(ratio) AS margins
    FROM {{peers/peer_ratios}} WHERE metric = 'net_margin' GROUP BY ALL
    UNION ALL
    SELECT subsector, fiscal_year, companies, rounds + 1,
        list_filter(margins, lambda margin: abs(margin - mean) <= reach) AS inside
    FROM (SELECT *, list_avg(margins) AS mean, 3 * list_stddev_samp(margins) AS reach FROM passes)
    WHERE reach > 0 AND len(inside) < len(margins)
)
SELECT subsector, fiscal_year, companies, len(margins) AS kept, rounds,
    list_avg(margins) AS mean_net_margin, list_min(margins) AS min_net_margin,
    list_max(margins) AS max_net_margin
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY subsector, fiscal_year)
