WITH members AS (
    SELECT subsector, fiscal_year, ticker, net_income / total_revenue AS margin,
        total_revenue / sum(total_revenue) OVER peers AS share,
        sum(net_income) OVER peers / sum(total_revenue) OVER peers AS pooled
    FROM {{operators/company_years}} JOIN dim_company USING (ticker)
    WHERE total_revenue > 0 AND net_income IS NOT NULL
    WINDOW peers AS (PARTITION BY subsector, fiscal_year)
), paired AS (
    SELECT subsector, fiscal_year, later.margin, later.share, later.pooled,
        earlier.margin AS old_margin, earlier.share AS old_share,
        max(earlier.pooled) OVER (PARTITION BY subsector, fiscal_year) AS prior_margin
    FROM members later
    FULL JOIN (SELECT * REPLACE (fiscal_year + 1 AS fiscal_year) FROM members) earlier
        USING (subsector, fiscal_year, ticker)
)
SELECT subsector, fiscal_year, prior_margin, max(pooled) AS pooled_margin,
    count(share + old_share) AS stayers, count(share) - stayers AS entrants,
    count(old_share) - stayers AS leavers,
    coalesce(sum((share + old_share) / 2 * (margin - old_margin)), 0) AS own_effect,
    coalesce(sum((share - old_share) * ((margin + old_margin) / 2 - prior_margin)), 0) AS mix_effect,
    sum(if(old_share IS NULL, share * (margin - prior_margin), 0)) AS entry_effect,
    sum(if(share IS NULL, old_share * (prior_margin - old_margin), 0)) AS exit_effect
FROM paired
WHERE prior_margin IS NOT NULL
GROUP BY subsector, fiscal_year, prior_margin
HAVING pooled_margin IS NOT NULL
