"""Readers and writers for CSV files, the raw line archive and versioned Parquet tables."""
