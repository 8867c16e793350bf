SELECT subsector, fiscal_year, median(gross_margin) AS median_gross_margin,
    median(net_margin) AS median_net_margin, count(*) AS subsector_company_count
FROM {{functions/company_ratios}} JOIN dim_company USING (ticker)
GROUP BY ALL
