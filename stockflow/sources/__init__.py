"""Table readers, declared schemas, ingest jobs, sinks and SQL access."""
