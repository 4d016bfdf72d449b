"""Spark ML models trained on listings and their history."""
