"""Column expressions for raw string parsing, CSV parsing, dates and business labels."""
