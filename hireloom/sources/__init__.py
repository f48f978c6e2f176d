"""Readers for source files, and readers and writers for Parquet and database tables."""
