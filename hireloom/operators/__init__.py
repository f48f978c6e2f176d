"""Generic, skew-resistant DataFrame operators with no recruiting-specific logic."""
