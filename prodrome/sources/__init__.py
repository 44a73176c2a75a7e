"""Readers and writers for Parquet and CSV tables, raw CSV deliveries, and incrementally updated tables."""
