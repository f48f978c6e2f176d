"""Tests for the hireloom library."""
