"""Structured Streaming jobs: incremental ingest and running per-job and per-series state."""
