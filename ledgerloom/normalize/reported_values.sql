-- The feed's resolved values, and the one helper input that the fallback formulas need.
FROM {{normalize/resolve_annual}}
UNION ALL BY NAME
SELECT ticker, fiscal_year, tag AS line_item, val AS value
FROM {{normalize/resolve_instant}}
WHERE tag = 'LiabilitiesNoncurrent' AND val IS NOT NULL
