SELECT entry_id, ticker, printf('%010d', cik) AS padded_cik,
    'https://filings.example/companyfacts/CIK' || padded_cik || '.json' AS url,
    ticker || '_companyfacts.json' AS file_name
FROM roster
WHERE ticker IS NOT NULL AND cik IS NOT NULL
