"""alertlake: Spark-native processing of intrusion-prevention alert logs.

The package cleans raw alert exports (CSV text, spreadsheets, JSON search
documents, raw rows), keeps a keyed alert store with latest-arrival-wins
merges, answers searches against it and computes threat reports, all as
DataFrame plans that Spark distributes.
"""

__all__ = ["schema"]
