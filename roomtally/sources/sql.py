"""DuckDB reference queries for the listings extract and CSV export."""

from roomtally.schema import LISTING_COLUMNS
from roomtally.sql import QUARTIER

EXTRACT_LISTINGS = f"""
SELECT id AS listing_id, host_id, {QUARTIER} AS quartier, room_type, availability_30
FROM listings WHERE has_availability = 't' AND id IS NOT NULL AND host_id <> ''"""

EXPORT_LISTINGS_CSV = f"""
SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in LISTING_COLUMNS)}
FROM listings WHERE concat({", ".join(LISTING_COLUMNS)}) <> ''"""
