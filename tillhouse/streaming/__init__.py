"""Restartable Structured Streaming tasks that process all available data and then stop."""
