"""Readers for tables, text files and streams, and the Parquet tables that jobs write."""
