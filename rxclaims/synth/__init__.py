"""Reproducible synthetic claims and planted defects, generated in parallel by Spark."""
