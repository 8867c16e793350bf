WITH margin_facts AS (
    FROM fact_financials WHERE line_item IN ('total_revenue', 'gross_profit', 'net_income')
)
SELECT * EXCLUDE (subsector_company_count, peer_comparison_available)
FROM (WITH fact_financials AS (FROM margin_facts) FROM {{reports/peer_comparison}})
ORDER BY subsector, fiscal_year, ticker
