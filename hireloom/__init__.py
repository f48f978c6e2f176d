"""Recruiting analytics on Apache Spark: load dirty sources, build a star schema, report on hiring."""

__version__ = "0.1.0"
