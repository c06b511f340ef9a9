"""Readers for alert inputs: raw rows, the keyed store, CSV exports,
spreadsheet exports and JSON search documents."""
