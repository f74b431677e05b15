"""Structured Streaming jobs: trip zone and cell counts, the hot-cell top k, and feed ingestion."""
