"""Reading the sales star and writing its outputs: Parquet, catalog tables, CSV."""
