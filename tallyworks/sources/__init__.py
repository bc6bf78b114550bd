"""Readers and writers: Parquet tables, delimited text, SQL databases and stored results."""
