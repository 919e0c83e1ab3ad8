"""Table readers with declared schemas, sinks and catalog registration."""
