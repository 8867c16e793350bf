SELECT entry_id, ticker,
    list_filter(
        [if(cik IS NULL, 'cik', NULL), if(name IS NULL, 'name', NULL),
         if(subsector IS NULL, 'subsector', NULL), if(ticker IS NULL, 'ticker', NULL)],
        lambda field: field IS NOT NULL
    ) AS missing_fields
FROM roster
WHERE len(missing_fields) > 0
