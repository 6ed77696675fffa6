"""Parquet table storage, merge operations and shared scratch space."""
