"""Readers and writers: Parquet tables, CSV stages, SQLite files, stored tables and run logs."""
