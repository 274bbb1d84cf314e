"""The merge-on-read lake table kept as plain Parquet, its compaction and catalog entries."""
