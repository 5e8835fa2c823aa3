"""Warehouse models and their reports. Each report takes a model and returns a DataFrame."""
