"""Column expressions: dates, exact arithmetic, financial metrics and provenance."""
