"""Column expressions shared by ingestion and reporting."""
