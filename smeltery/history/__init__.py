"""SCD Type 2 history and point-in-time lookups for customers and orders."""
