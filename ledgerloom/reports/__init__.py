"""Analyst-facing outputs: the four standard reports, semantic views and dashboard extracts."""
