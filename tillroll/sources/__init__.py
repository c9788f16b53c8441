"""Readers and writers at the edges of the engine: Parquet tables, CSV staging, workbooks."""
