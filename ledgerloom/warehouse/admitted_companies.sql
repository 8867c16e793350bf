-- Each ticker's first roster entry that is complete and fits the company dimension.
SELECT ticker, name AS company_name, subsector
FROM roster
WHERE cik IS NOT NULL AND length(ticker) <= 10 AND length(name) <= 100 AND length(subsector) <= 50
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY entry_id) = 1
