"""I/O for JSON feeds, landing tables, stored Parquet tables and working directories."""
