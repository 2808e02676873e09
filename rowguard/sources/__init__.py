"""Readers and writers for Parquet folders, CSV files, catalog tables and scratch storage."""
