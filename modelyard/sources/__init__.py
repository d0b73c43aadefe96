"""Readers for Parquet tables, SQL databases and file-based run stores."""
