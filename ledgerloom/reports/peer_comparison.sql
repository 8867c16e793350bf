WITH compared AS (
    SELECT ticker, company_name, subsector, fiscal_year, gross_margin,
        median(gross_margin) OVER peers AS subsector_median_gross_margin,
        gross_margin - subsector_median_gross_margin AS gross_margin_variance_vs_subsector,
        if(gross_margin IS NULL, NULL, rank() OVER (peers ORDER BY gross_margin NULLS LAST) - 1)
            / greatest(count(*) OVER peers - 1, 1) AS gross_margin_percentile_in_subsector,
        net_margin, median(net_margin) OVER peers AS subsector_median_net_margin,
        count(*) OVER peers AS subsector_company_count
    FROM {{functions/company_ratios}} JOIN dim_company USING (ticker)
    WINDOW peers AS (PARTITION BY subsector, fiscal_year)
)
SELECT ticker, company_name, subsector, fiscal_year,
    round(COLUMNS('margin')::DECIMAL(38, 13), 4)::DOUBLE,
    subsector_company_count, subsector_company_count > 1 AS peer_comparison_available
FROM compared
