"""Readers and writers: tables, the log tree, NDJSON drops, spec files, the store."""
