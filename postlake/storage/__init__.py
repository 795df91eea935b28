"""Storage layer: the shared working directory, versioned Parquet tables and files addressed by key."""
