WITH facts AS (
    SELECT line_item, fiscal_year::TEXT AS fiscal_year, subsector, '' AS "all", provenance
    FROM {{audits/classified_facts}} JOIN dim_company USING (ticker)
)
SELECT group_kind, group_value, count(*) AS attempted,
    count(*) FILTER (provenance = 'direct') AS direct,
    count(*) FILTER (provenance = 'computed') AS computed,
    count(*) FILTER (provenance = 'missing') AS missing,
    round_even(1000 * missing / attempted, 0) / 10 AS missing_rate_pct
FROM facts UNPIVOT (group_value FOR group_kind IN (line_item, fiscal_year, subsector, "all"))
GROUP BY group_kind, group_value
