"""Readers and writers for Parquet, CSV, JDBC and the warehouse of published tables."""
