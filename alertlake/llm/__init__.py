"""Preparing text corpora for language-model training: scoring, filtering, linking and encoding documents."""
