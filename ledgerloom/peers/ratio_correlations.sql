WITH ratios AS (
    SELECT ticker, fiscal_year, metric, ratio
    FROM {{functions/company_ratios}}
    UNPIVOT (ratio FOR metric IN (current_ratio, debt_to_assets, gross_margin, net_margin))
), ranks AS (
    SELECT fiscal_year, a.metric AS metric_a, b.metric AS metric_b,
        (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
        (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM ratios a JOIN ratios b USING (ticker, fiscal_year)
    WHERE a.metric < b.metric
    WINDOW by_a AS (PARTITION BY fiscal_year, a.metric, b.metric ORDER BY a.ratio),
        by_b AS (PARTITION BY fiscal_year, a.metric, b.metric ORDER BY b.ratio)
)
SELECT fiscal_year, metric_a, metric_b, count(*) AS companies,
    nullif(corr(rank_a, rank_b), 'NaN') AS rank_correlation
FROM ranks GROUP BY ALL HAVING count(*) >= 3
