"""Data lineage and data quality audits."""
