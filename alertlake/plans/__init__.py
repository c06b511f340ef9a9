"""Composed plans: cleaning profiles, reports, store loads and searches."""
