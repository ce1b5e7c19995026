"""DataFrame operators: series handling, ingest, staging, weather, reports."""
