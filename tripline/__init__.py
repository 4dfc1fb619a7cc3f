"""tripline: taxi-trip data engineering on Spark.

Ingest monthly trip files, conform and deduplicate records, load tables
incrementally, build a star schema with revenue marts, run data-quality
checks and window event streams, all expressed with the DataFrame, SQL and
Structured Streaming APIs so that Catalyst plans the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
