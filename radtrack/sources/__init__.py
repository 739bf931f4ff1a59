"""Readers and writers: Parquet tables, CSV chunk files and JDBC ranges."""
