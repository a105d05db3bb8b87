"""Structured Streaming versions of the ingest, the session dedupe and the daily rollup."""
