"""Data quality checks for the raw layer and deliveries. They report findings without modifying data."""
