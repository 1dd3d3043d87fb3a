"""Readers of landed captures and stored tables, lookups and SQL access."""
