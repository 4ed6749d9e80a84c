"""I/O for Parquet tables, CSV exports, job folders and upsert tables."""
