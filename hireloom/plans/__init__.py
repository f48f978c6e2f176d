"""Batch jobs that write tables: raw layer ingestion, warehouse builds, and maintenance."""
