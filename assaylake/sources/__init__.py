"""Readers and writers: text, CSV, JSON Lines, JDBC and Parquet."""
