"""Data quality checks, source freshness and reconciliation."""
