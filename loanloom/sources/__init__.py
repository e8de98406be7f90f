"""I/O for Parquet tables, CSV files, JSON exports and write-once output directories."""
