WITH companies AS (
    SELECT ticker, arg_min(cik, entry_id) AS cik
    FROM roster WHERE COLUMNS(*) IS NOT NULL GROUP BY ticker
), newest AS (
    SELECT file_name, landing_id FROM raw_documents
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1
)
SELECT ticker, cik,
    CASE WHEN landing_id IS NULL THEN 'absent' WHEN payload IS NULL THEN 'corrupt' ELSE 'parsed'
    END AS status,
    landing_id, sha256(payload) AS payload_sha256
FROM companies
LEFT JOIN newest ON newest.file_name = ticker || '_companyfacts.json'
LEFT JOIN {{ingest/sound_landings}} USING (landing_id)
