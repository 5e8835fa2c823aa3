"""A sales warehouse on PySpark: CSV ingestion, versioned merges, dimensional models, audits and reports."""

__version__ = "0.1.0"
