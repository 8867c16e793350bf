"""Statistical models built on the warehouse: forecasts, risk, similarity and structure."""
