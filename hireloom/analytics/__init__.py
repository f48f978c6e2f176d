"""Exact hiring reports. ``queries`` runs each report against a directory of raw tables."""
