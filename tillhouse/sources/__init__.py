"""Data sources and sinks: schema definitions, the landing zone, CSV ingestion and table storage."""
