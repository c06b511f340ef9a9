"""Writers: store snapshots, cleaned tables, report tables, JSON documents
and batched sends to an external index."""
