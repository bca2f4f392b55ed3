"""Readers and writers for Parquet tables, text feeds, feature files, databases and the warehouse."""
