"""Readers for Parquet tables, CSV exports, relational databases and external tables."""
