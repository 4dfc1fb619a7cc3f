"""Structured Streaming jobs over the ride topics: decode, window, sessionize, sink.

- ``source``: topic sources (a stored topic log of Parquet files, or Kafka).
- ``jobs``: the stream jobs (decode with quarantine, pass-through, tumbling windows,
  sessions, threshold counts, preview, publish, resume, bounded-state late drops).
- ``sessions``: activity sessions as a custom stateful operator in the state store.
- ``sinks``: ``foreachBatch`` sinks that stay correct when a batch is replayed.
"""
