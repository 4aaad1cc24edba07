"""Data sources and sinks: input directories, Parquet tables, CSV files and the data lake."""
