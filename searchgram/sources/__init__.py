"""Readers and writers: Parquet tables, text folders, streams and JDBC."""
