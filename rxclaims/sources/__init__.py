"""Typed readers and writers for claims data."""
