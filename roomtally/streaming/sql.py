"""DuckDB reference queries for the streaming jobs' final results, computed over the full feed."""

from roomtally.history.sql import merged_history
from roomtally.sql import (
    SCRAPE_DATE,
    order_desc_nulls_last,
    room_type_rates,
    deduplicate_calendar_rows,
)

_LATEST_ROWS = deduplicate_calendar_rows("listing_feed", "snapshot_no", "delivered_at")

STREAM_MERGE_CALENDARS = merged_history(_LATEST_ROWS)

STREAM_UNAVAILABILITY_BY_ROOM_TYPE = room_type_rates(_LATEST_ROWS)

STREAM_CURRENT_LISTINGS = f"""
SELECT id, snapshot_no, timezone('UTC', delivered_at) AS delivered_at, calendar_last_scraped,
    host_id, neighbourhood_cleansed, room_type, availability_30, number_of_reviews
FROM listing_feed WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY
    {order_desc_nulls_last("snapshot_no", "delivered_at", "calendar_last_scraped", "host_id")},
    {order_desc_nulls_last("neighbourhood_cleansed", "room_type", "availability_30", "number_of_reviews")})
"""

STREAM_LARGE_HOSTS = """
SELECT snapshot_no, host_id, count(*) AS distinct_listings,
    list_sort(list(first_seen))[101] AS crossed_at
FROM (SELECT snapshot_no, host_id, id, timezone('UTC', min(delivered_at)) AS first_seen
      FROM listing_feed WHERE id IS NOT NULL AND host_id <> '' GROUP BY 1, 2, 3)
GROUP BY 1, 2 HAVING count(*) > 100"""

STREAM_DAILY_ARRIVALS = f"""
SELECT delivery_day, count(*) AS delivered, count(*) FILTER (NOT has_key) AS keyless,
    count(*) FILTER (has_key AND scraped IS NULL) AS undated,
    count(*) FILTER (has_key AND scraped < delivery_day - 7) AS stale,
    count(*) FILTER (has_key AND scraped >= delivery_day - 7) AS fresh
FROM (SELECT timezone('UTC', delivered_at)::DATE AS delivery_day, {SCRAPE_DATE} AS scraped,
          id IS NOT NULL AND calendar_last_scraped IS NOT NULL AS has_key
      FROM listing_feed)
GROUP BY delivery_day"""
