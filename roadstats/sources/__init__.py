"""Reading crash exports: declared table schemas, Parquet and CSV readers,
whole-row cleaning and manifest-driven loading."""
