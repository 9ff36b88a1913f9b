"""Structured Streaming jobs over landed ride records and published ride files.

Each job takes a streaming DataFrame (for example ``spark.readStream`` over
the landing folder), a sink folder and a checkpoint folder, and returns the
started ``StreamingQuery``.  Sinks are exactly-once: Parquet file sinks with
their commit log, or ``foreachBatch`` writers that overwrite one folder per
batch id, so a replayed batch replaces its own earlier output.
"""
