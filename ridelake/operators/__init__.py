"""Relational operators over trips, messages and lookups."""
