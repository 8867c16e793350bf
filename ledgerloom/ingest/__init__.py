"""Ingestion of the company roster and raw company documents."""
