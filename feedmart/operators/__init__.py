"""Operators over whole tables: validation, merges and data checks."""
