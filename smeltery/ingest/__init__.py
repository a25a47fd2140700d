"""Ingestion: load one or more execution dates from a configured source into a configured landing directory."""
