SELECT ticker, fiscal_year, line_item, value, source_tag, landing_id
FROM {{normalize/normalize_financials}} JOIN {{ingest/land_raw_documents}} USING (ticker)
