"""Storage layer: Parquet tables on any Hadoop file system, and a shared scratch folder."""
