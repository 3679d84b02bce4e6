"""Readers: text lines (with paths or byte offsets), CSV, partitioned
folders, connector and catalog tables, and folders of Parquet tables."""
