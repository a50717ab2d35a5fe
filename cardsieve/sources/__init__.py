"""Data I/O: declared schemas, Parquet tables, CSV files and the shared working directory."""
