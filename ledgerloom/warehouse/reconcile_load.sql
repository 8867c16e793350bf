WITH lines AS (
    SELECT *, count(*) OVER same_key AS copies
    FROM {{warehouse/well_formed_rows}}
    WINDOW same_key AS (PARTITION BY ticker, fiscal_year, line_item)
    QUALIFY row_id = min(row_id) OVER same_key
)
SELECT fiscal_year, line_item, coalesce(sum(copies), 0)::BIGINT AS expected_rows,
    count(facts.source_tag) AS actual_rows, expected_rows = actual_rows AS counts_match,
    count(*) FILTER (facts.source_tag IS NULL) AS only_in_files,
    count(*) FILTER (row_id IS NULL) AS only_in_warehouse,
    count(row_id) FILTER (facts.source_tag IS NOT NULL AND facts.value IS DISTINCT FROM lines.value)
        AS values_differ
FROM lines FULL JOIN fact_financials facts USING (ticker, fiscal_year, line_item)
GROUP BY fiscal_year, line_item
