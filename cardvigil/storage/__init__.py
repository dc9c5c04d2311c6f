"""Storage layer: Parquet tables on any file system accessible to Spark."""
