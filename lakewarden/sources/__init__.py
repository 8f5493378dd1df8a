"""Data sources and sinks: input directories, the run lake, Parquet tables and databases."""
