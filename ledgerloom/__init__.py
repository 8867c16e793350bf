"""Financial-statement analytics on Spark, from raw XBRL filings to reports and peer benchmarks."""
