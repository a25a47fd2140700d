"""Data quality: declarative tests, failing-row reports, quarantine tables, profiling and a publish quality gate."""
