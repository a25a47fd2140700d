"""Incremental maintenance: apply new loads to tables with the same result as a full rebuild."""
