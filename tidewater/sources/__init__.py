"""Readers: parquet tables by name, binary files, config-driven file ingest."""
