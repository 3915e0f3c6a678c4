"""Incremental and streaming ingestion of landed pages and change requests.

State lies in Parquet folders under one path. Every micro-batch writes its
rows to a partition of its own and reads those of earlier batches only, so a
batch that is repeated after a stop replaces its partition with the same rows.
Current tables are views: an aggregate over the rows of all batches.
"""
