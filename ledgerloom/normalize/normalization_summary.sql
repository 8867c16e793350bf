WITH outcomes AS {{ingest/land_raw_documents}}
SELECT 2019 AS fiscal_year_start, 2023 AS fiscal_year_end,
    (SELECT count(*) FROM outcomes) AS total_companies,
    (SELECT coalesce(list(ticker ORDER BY ticker), []) FROM outcomes WHERE status <> 'parsed')
        AS companies_skipped,
    count(*) AS total_values_attempted,
    count(*) FILTER (source_tag <> 'MISSING' AND source_tag NOT LIKE 'COMPUTED:%')
        AS resolved_directly,
    count(*) FILTER (source_tag LIKE 'COMPUTED:%') AS resolved_via_fallback,
    count(*) FILTER (source_tag = 'MISSING') AS missing,
    round_even(1000 * missing / greatest(count(*), 1), 0) / 10 AS missing_rate_pct
FROM {{normalize/normalize_financials}}
