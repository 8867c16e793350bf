SELECT ticker, points.* EXCLUDE (landing_id)
FROM {{ingest/land_raw_documents}}
JOIN {{ingest/landed_datapoints}} points USING (landing_id)
