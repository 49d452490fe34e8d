"""Structured Streaming jobs: file-by-file ingest, quarantine, incremental rollup, stage loading."""
