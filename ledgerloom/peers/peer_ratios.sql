-- One row per known company, year and core ratio that can be computed.
SELECT ticker, fiscal_year, metric, subsector, ratio
FROM (
    UNPIVOT {{functions/company_ratios}}
    ON COLUMNS(* EXCLUDE (ticker, fiscal_year)) INTO NAME metric VALUE ratio
)
JOIN dim_company USING (ticker)
