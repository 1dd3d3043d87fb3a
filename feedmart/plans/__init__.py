"""Composed plans: warehouse models, marts, reports, pages and loaders."""
