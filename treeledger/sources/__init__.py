"""Data sources and sinks: Parquet tables, file system directories, file contents and TSV."""
