"""Alternatives to fiscal-year reporting: quarterly, calendar-year and point-in-time values."""
