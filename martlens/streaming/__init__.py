"""Structured Streaming versions of ingest, the fact table and its roll-ups.

* ``raw_files``: each raw table's folder is a file stream appended once per
  file to the stored table (file sink + checkpoint: exactly once, restartable).
* ``fact_stream``: orders and items arrive as two streams, late and in any
  order; a stream-stream join keeps both sides in state until they meet, the
  dimension tables join as static sides, and the fact rows are appended to a
  file sink.
* ``rollups``: totals per order and month written for every batch of the fact
  sink; monthly revenue, distinct orders and the KPIs are read from them.
"""
