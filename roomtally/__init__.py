"""Spark jobs that load, store and analyse snapshots of a short-term-rental market."""
