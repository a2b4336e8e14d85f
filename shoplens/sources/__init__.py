"""Readers: stored tables, raw delivery records, archives and CSV files."""
