SELECT ticker, fiscal_year, line_item, statement_type,
    value / nullif(if(statement_type = 'balance_sheet', total_assets, total_revenue), 0) AS share,
    median(share) OVER (PARTITION BY subsector, fiscal_year, line_item) AS peer_median_share
FROM fact_financials
JOIN {{operators/company_years}} USING (ticker, fiscal_year)
JOIN dim_company USING (ticker)
JOIN tag_map USING (line_item)
WHERE line_item <> 'diluted_eps'
