"""Structured Streaming jobs that incrementally update stored tables.

Filings can arrive months late and must still be processed, so no job uses a watermark. Every batch
handler is idempotent, which gives exactly-once results across restarts.
"""
