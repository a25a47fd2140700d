"""Entity resolution: match customer records for the same person, which uniqueness tests on IDs and emails miss."""
