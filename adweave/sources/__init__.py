"""Readers of the three feeds: Parquet tables, JSON and CSV files, and streams."""
