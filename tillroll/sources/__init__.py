"""Readers and writers for raw text, saved totals, formatted reports and Parquet tables."""
