"""Incremental jobs over arriving exports (Structured Streaming).

Sinks are folders of Parquet files.  Every micro-batch writes below its own
``batch_id`` partition with overwrite semantics, so a batch replayed after a
restart replaces its earlier output instead of adding to it; together with
the query checkpoint this gives exactly-once results.
"""
