"""Availability history: one row per listing and scrape, retained after a listing is delisted."""
