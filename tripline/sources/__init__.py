"""Readers: trip tables, CSV and Parquet scans, monthly-file ingestion, paged JSON."""
