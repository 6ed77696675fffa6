"""Reports on spending, fraud, markets, currencies and compute usage.

Each report takes facts and dimensions as DataFrames, either read from a warehouse or derived from an export.
"""
