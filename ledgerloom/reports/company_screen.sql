SELECT ticker, company_name, subsector, fiscal_year, gross_margin, fcf_margin, revenue_yoy_growth
FROM {{reports/company_year_metrics}}
QUALIFY gross_margin > median(gross_margin) OVER (PARTITION BY subsector, fiscal_year)
    AND revenue_yoy_growth > 0 AND fcf_margin > 0
