"""Normalization: one clean annual value per company, year and line item, with its provenance."""
