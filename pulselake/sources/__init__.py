"""Data sources and sinks: Parquet tables, landing files, relational databases and SQL."""
