"""Streaming jobs that update tables incrementally.

Recruiting events can arrive months late and must still be counted, so no job uses ``withWatermark``.
Long-term state is stored in Parquet tables, and each micro-batch updates only the keys it contains.
"""
