"""Text corpus preparation for language model training: filtering, deduplication, redaction, scoring and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Null text is treated as empty,
empty input produces empty output, and extra columns never affect the result, regardless of their names.
"""
