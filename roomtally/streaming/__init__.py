"""Structured Streaming jobs that update tables incrementally as files and records arrive.

Each job returns a ``DataStreamWriter``; the caller sets its trigger and checkpoint location. Late
records are always accepted, so there are no watermarks. Per-listing state is kept in the Parquet
tables rather than in a state store, where it could never be evicted. Every sink is idempotent,
because Spark replays a micro-batch after a failure.
"""
