"""Readers and writers: trip tables, lookup files, broker topics, databases."""
