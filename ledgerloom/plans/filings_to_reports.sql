WITH fact_financials AS {{normalize/normalize_financials}},
dim_company AS {{warehouse/admitted_companies}}
FROM {{reports/cash_flow_analysis}}
