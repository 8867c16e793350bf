-- Each fact with its kind of provenance.
SELECT *,
    CASE WHEN source_tag = 'MISSING' THEN 'missing'
        WHEN source_tag LIKE 'COMPUTED:%' THEN 'computed'
        ELSE 'direct' END AS provenance
FROM fact_financials
