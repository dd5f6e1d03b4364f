"""Composite jobs: each reads a data folder and returns or publishes a table."""
