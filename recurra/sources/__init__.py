"""Data I/O: declared schemas, Parquet and CSV exports, billing files and stored tables."""
