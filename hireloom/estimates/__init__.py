"""Sketches and similarity search for queries whose exact computation would shuffle too much data."""
