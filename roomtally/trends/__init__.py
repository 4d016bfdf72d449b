"""Market trends across snapshots, computed from the listing feed."""
