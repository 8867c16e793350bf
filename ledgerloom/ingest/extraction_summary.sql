SELECT 2019 AS fiscal_year_start, 2023 AS fiscal_year_end, count(*) AS total_companies,
    coalesce(list(ticker ORDER BY ticker) FILTER (status = 'parsed'), []) AS succeeded,
    coalesce(
        list({'ticker': ticker, 'cik': cik, 'error': status} ORDER BY ticker)
            FILTER (status <> 'parsed'),
        []
    ) AS failed
FROM {{ingest/land_raw_documents}}
