"""Explicit schemas for the input tables. Schema inference is never used."""

from ledgerloom.model import MONEY_TYPE

# Timestamps are UTC values stored as timestamp_ntz, so no result depends on the session time zone.
SCHEMAS = {
    "roster": "entry_id bigint, ticker string, name string, cik bigint, subsector string",
    "tag_map": "line_item string, statement_type string, display_name string, tags array<string>, "
    "unit string",
    "raw_documents": "landing_id bigint, file_name string, landed_at timestamp_ntz, payload string",
    "datapoints": "point_id bigint, ticker string, taxonomy string, tag string, unit string, "
    f"period_start string, period_end string, val {MONEY_TYPE}, accn string, fy int, fp string, "
    "form string, filed string, received_at timestamp_ntz",
    "statement_rows": "row_id bigint, statement_type string, ticker string, fiscal_year string, "
    "line_item string, value string, source_tag string",
    "dim_company": "ticker string, company_name string, subsector string",
    "fact_financials": f"ticker string, fiscal_year int, line_item string, value {MONEY_TYPE}, "
    "source_tag string",
}
