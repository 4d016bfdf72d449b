"""DuckDB reference queries for the trend results."""

from roomtally.sql import (
    IS_INSTANT,
    QUARTIER,
    ROOM_TYPE,
    SCRAPE_DATE,
    SCRAPE_MONTH,
    SIZE_BAND,
    order_desc_nulls_last,
    divide_half_even,
    percentage,
    top_ten_neighbourhoods,
    with_integer_columns,
)

_TYPED_FEED = with_integer_columns("listing_feed")

SNAPSHOT_QUESTION_TRENDS = f"""
SELECT snapshot_no, listing_rows, available_rows,
    {percentage("instant", "listing_rows")} AS instant_pct, hosts, large_hosts,
    {percentage("superhosts", "hosts")} AS superhost_pct, median_reviews
FROM (SELECT snapshot_no, count(*) AS listing_rows,
          count(*) FILTER (has_availability = 't') AS available_rows,
          count(*) FILTER ({IS_INSTANT}) AS instant, count(DISTINCT host) AS hosts,
          count(DISTINCT host) FILTER (size > 100) AS large_hosts,
          count(DISTINCT host) FILTER (host_is_superhost = 't') AS superhosts,
          median(number_of_reviews::DOUBLE) AS median_reviews
      FROM (SELECT *, nullif(host_id, '') AS host,
                count(*) OVER (PARTITION BY snapshot_no, host_id) AS size FROM {_TYPED_FEED})
      GROUP BY snapshot_no)"""

LISTING_VERSIONS = f"""
WITH states AS (
    SELECT *, [host_id, neighbourhood_cleansed, room_type] AS state
    FROM listing_feed WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id, snapshot_no ORDER BY
        {order_desc_nulls_last("delivered_at", "host_id", "neighbourhood_cleansed", "room_type")})),
starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY snapshot_no))
SELECT id, row_number() OVER w AS version_no, host_id, neighbourhood_cleansed, room_type,
    snapshot_no AS from_snapshot, lead(snapshot_no) OVER w AS to_snapshot
FROM starts WINDOW w AS (PARTITION BY id ORDER BY snapshot_no)"""

TOP_NEIGHBOURHOODS_AS_SCRAPED = top_ten_neighbourhoods(
    f"""(
    SELECT {SCRAPE_MONTH} AS mois, {QUARTIER} AS quartier, availability_30 FROM {_TYPED_FEED}
    WHERE id IS NOT NULL AND mois IS NOT NULL AND availability_30 IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id, calendar_last_scraped ORDER BY
        {order_desc_nulls_last("snapshot_no", "delivered_at", "availability_30", "quartier")}))"""
)

SNAPSHOT_CHURN = """
WITH snapshots AS (
    SELECT snapshot_no, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS predecessor
    FROM listing_feed GROUP BY snapshot_no),
seen AS (SELECT DISTINCT id, snapshot_no AS seen_in FROM listing_feed WHERE id IS NOT NULL),
counts AS (
    SELECT snapshot_no,
        (SELECT count(*) FROM seen WHERE seen_in = snapshot_no) AS listed,
        (SELECT count(*) FROM seen WHERE seen_in = predecessor) AS listed_before,
        (SELECT count(*) FROM seen a JOIN seen b USING (id)
         WHERE a.seen_in = snapshot_no AND b.seen_in = predecessor) AS kept,
        (SELECT count(*) FROM (SELECT min(seen_in) AS first_seen FROM seen GROUP BY id)
         WHERE first_seen = snapshot_no) AS added
    FROM snapshots)
SELECT snapshot_no, listed, kept, added, listed - kept - added AS returned,
    listed_before - kept AS removed
FROM counts"""

LISTING_RETENTION = f"""
WITH firsts AS (
    SELECT id, min(snapshot_no) AS first_snapshot,
        count(*) OVER (PARTITION BY min(snapshot_no)) AS at_start
    FROM listing_feed WHERE id IS NOT NULL GROUP BY id)
SELECT first_snapshot, later.snapshot_no, count(seen.id) AS listings,
    {percentage("count(seen.id)", "at_start")} AS retained_pct
FROM firsts JOIN (SELECT DISTINCT snapshot_no FROM listing_feed) later
    ON later.snapshot_no >= first_snapshot
LEFT JOIN (SELECT DISTINCT id, snapshot_no FROM listing_feed) seen
    ON seen.id = firsts.id AND seen.snapshot_no = later.snapshot_no
GROUP BY first_snapshot, later.snapshot_no, at_start"""

SUPERHOST_TRANSITIONS = """
WITH statuses AS (
    SELECT snapshot_no, dense_rank() OVER (ORDER BY snapshot_no) AS place, host_id,
        CASE WHEN bool_or(host_is_superhost = 't') THEN 'superhost' ELSE 'other' END AS status
    FROM listing_feed WHERE host_id <> '' GROUP BY snapshot_no, host_id),
moves AS (
    SELECT coalesce(b.place, a.place + 1) AS place, coalesce(a.status, 'absent') AS from_status,
        coalesce(b.status, 'absent') AS to_status
    FROM statuses a FULL JOIN statuses b ON a.host_id = b.host_id AND a.place + 1 = b.place)
SELECT snapshot_no, from_status, to_status, count(*) AS hosts
FROM moves JOIN (SELECT DISTINCT snapshot_no, place FROM statuses) USING (place)
WHERE place > 1 GROUP BY 1, 2, 3"""

LINKED_HOST_GROUPS = """
WITH RECURSIVE holdings AS (
    SELECT DISTINCT id, host_id FROM listing_feed WHERE id <> '' AND host_id <> ''),
links AS (
    SELECT DISTINCT a.host_id, b.host_id AS partner FROM holdings a JOIN holdings b USING (id)),
reached(host_id, origin) AS (
    SELECT host_id, host_id FROM holdings
    UNION SELECT partner, origin FROM reached JOIN links USING (host_id) WHERE origin < partner),
members AS (SELECT host_id, min(origin) AS group_id FROM reached GROUP BY host_id)
SELECT host_id, group_id, group_hosts, group_listings, group_listings > 100 AS is_large
FROM members JOIN (
    SELECT group_id, count(DISTINCT host_id) AS group_hosts, count(DISTINCT id) AS group_listings
    FROM members JOIN holdings USING (host_id) GROUP BY group_id) USING (group_id)"""

HOST_HANDOVERS = f"""
WITH holdings AS (
    SELECT id, snapshot_no, host_id FROM listing_feed WHERE id <> '' AND host_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, snapshot_no ORDER BY {order_desc_nulls_last("delivered_at", "host_id")})),
banded AS (
    SELECT *, {SIZE_BAND} AS band
    FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_no, host_id) AS size FROM holdings))
SELECT taker.snapshot_no, giver.band AS from_band, taker.band AS to_band, count(*) AS listings
FROM banded taker
ASOF JOIN banded giver ON taker.id = giver.id AND taker.snapshot_no > giver.snapshot_no
WHERE taker.host_id <> giver.host_id GROUP BY 1, 2, 3"""

ESTIMATED_LET_NIGHTS = f"""
WITH usable AS (
    SELECT id, {SCRAPE_DATE} AS day, snapshot_no, delivered_at, number_of_reviews AS reviews,
        {QUARTIER} AS quartier, {ROOM_TYPE} AS room_type
    FROM {_TYPED_FEED} WHERE id IS NOT NULL AND day IS NOT NULL AND reviews >= 0),
latest AS (
    SELECT *, day - first(day) OVER w AS observed, reviews - first(reviews) OVER w AS gained
    FROM usable
    WINDOW w AS (
        PARTITION BY id ORDER BY day, snapshot_no, delivered_at, reviews, quartier, room_type)
    QUALIFY lead(day) OVER w IS NULL)
SELECT quartier, room_type, count(*) AS listings,
    {divide_half_even("sum(nights) * 100", "count(*)")} / 100 AS mean_nights,
    count(*) FILTER (nights > 120) AS over_limit,
    {percentage("over_limit", "count(*)")} AS over_limit_pct
FROM (SELECT *, least(gained::HUGEINT * 6 * 365 // observed, 365) AS nights
      FROM latest WHERE observed >= 180 AND gained >= 0)
GROUP BY 1, 2"""
