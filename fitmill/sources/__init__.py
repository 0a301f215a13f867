"""Readers and writers for Parquet tables, CSV files, raw lines, stored models and predictions."""
