"""Readers: raw text tables to typed DataFrames, with a quarantine for malformed rows."""
