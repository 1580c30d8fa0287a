"""Readers and writers for delimited files, the Parquet warehouse, exports and scratch tables."""
