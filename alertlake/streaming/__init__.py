"""Structured Streaming jobs over alerts arriving as files.

Raw alert rows and JSON documents land as Parquet files in a folder; each
job reads them with ``readStream`` and keeps its progress and state in a
checkpoint folder, so a stopped or killed job restarts where it left off.
Jobs that publish a table write one snapshot per micro-batch, named by the
batch id, so replaying a batch after a crash rewrites the same snapshot
instead of adding a second one.
"""
