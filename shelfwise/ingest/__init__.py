"""Ingest a retailer's dated Parquet feeds: window reloads, text exports and their control log."""
