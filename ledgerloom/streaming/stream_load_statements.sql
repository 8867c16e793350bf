WITH merged AS {{warehouse/merge_statement_rows}}
FROM (WITH fact_financials AS (FROM merged) FROM {{reports/subsector_medians}})
