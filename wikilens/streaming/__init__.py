"""Structured Streaming versions of the running counts and the last-author upsert.

Each stream reads parquet files as they land in a folder, keeps its aggregation
state in the checkpoint, and hands every micro-batch's updated rows to
``foreachBatch``, which writes them as that batch's partition of a keyed log
table (see ``wikilens.sinks.upsert``). A restarted query resumes from its
checkpoint; a replayed batch rewrites its own partition, so rows are never lost
or counted twice. ``read_*`` functions resolve the log into the current table.
"""
