"""Structured Streaming jobs: keyed upserts, hourly revenue with a lateness bound, CSV drop
ingestion and radius alerts, each driven by ``foreachBatch`` into a table store."""
