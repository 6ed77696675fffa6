"""Jobs that write to a warehouse: feed ingestion, the star schema build and the daily pipeline."""
