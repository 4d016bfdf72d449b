"""DuckDB reference queries for the expected output of the history jobs."""

from roomtally.schema import (
    AVAILABILITY_COLUMNS,
    CALENDAR_PAYLOAD,
    CALENDARS_SCHEMA,
    HORIZONS,
    RATE_COLUMNS,
)
from roomtally.sql import (
    SCRAPE_DATE,
    SCRAPE_MONTH,
    calendar_rows,
    order_desc_nulls_last,
    hundredths,
    mean_rate,
    divide_half_even,
    room_type_rates,
    deduplicate_calendar_rows,
)

_CALENDAR_COLUMNS = ", ".join(CALENDARS_SCHEMA.names)
_KEY_COLUMNS = "listing_id, calendar_last_scraped"
_PAYLOAD_STRUCT = f"struct_pack({', '.join(CALENDAR_PAYLOAD)})"
_RATE_EXPRESSIONS = ", ".join(
    f"{hundredths(AVAILABILITY_COLUMNS[n], n)} / 100 AS {RATE_COLUMNS[n]}"
    for n in HORIZONS
)
_DOCUMENT_COUNTS = """count(*) AS source_documents,
    count(*) FILTER (id IS NOT NULL AND calendar_last_scraped IS NOT NULL) AS calendar_documents"""
_DATED_SCRAPES = f"(SELECT *, {SCRAPE_DATE} AS scrape_date FROM calendars WHERE scrape_date IS NOT NULL)"
_TIMELINE_WINDOW = "PARTITION BY listing_id ORDER BY scrape_date, calendar_last_scraped"


def _with_rates_and_hash(relation: str) -> str:
    json_members = ", ".join(
        f"""'"{name}": ' || coalesce(to_json({name})::VARCHAR, 'null')"""
        for name in sorted([*CALENDARS_SCHEMA.names, *RATE_COLUMNS.values()])
    )
    return f"""
        SELECT *, sha256('{{' || concat_ws(', ', {json_members}) || '}}') AS payload_hash
        FROM (SELECT {_CALENDAR_COLUMNS}, {_RATE_EXPRESSIONS} FROM {relation})"""


def merged_history(updates: str) -> str:
    """Return SQL for the eight columns of ``calendars`` after upserting ``updates`` by key."""
    return f"""
        SELECT {_CALENDAR_COLUMNS} FROM {updates}
        UNION ALL SELECT {_CALENDAR_COLUMNS} FROM calendars ANTI JOIN {updates} USING ({_KEY_COLUMNS})"""


_MERGED_HISTORY = f"({merged_history(deduplicate_calendar_rows('listings'))})"

DERIVE_CALENDARS = _with_rates_and_hash(calendar_rows("listings"))

IMPORT_CALENDAR_HISTORY = _with_rates_and_hash("calendars")

DUPLICATE_CALENDAR_KEYS = f"""
SELECT {_CALENDAR_COLUMNS}, copies, variants FROM {deduplicate_calendar_rows("listings")}
JOIN (SELECT {_KEY_COLUMNS}, count(*) AS copies, count(DISTINCT {_PAYLOAD_STRUCT}) AS variants
      FROM {calendar_rows("listings")} GROUP BY {_KEY_COLUMNS}) USING ({_KEY_COLUMNS})
WHERE copies > 1"""

_CHANGED_COLUMN_CASES = ", ".join(
    f"CASE WHEN fresh.{name} IS DISTINCT FROM calendars.{name} THEN '{name}' END"
    for name in CALENDAR_PAYLOAD
)

DETECT_CALENDAR_CHANGES = f"""
SELECT {_KEY_COLUMNS},
    CASE WHEN is_new THEN 'inserted' WHEN differing = '' THEN 'unchanged' ELSE 'replaced' END
        AS change,
    CASE WHEN NOT is_new THEN nullif(differing, '') END AS changed_columns
FROM (SELECT {_KEY_COLUMNS}, calendars.listing_id IS NULL AS is_new,
          concat_ws(',', {_CHANGED_COLUMN_CASES}) AS differing
      FROM {deduplicate_calendar_rows("listings")} fresh LEFT JOIN calendars USING ({_KEY_COLUMNS}))"""

MERGE_CALENDARS = f"""
WITH changes AS ({DETECT_CALENDAR_CHANGES})
SELECT {_DOCUMENT_COUNTS},
    (SELECT count(*) FROM changes WHERE change = 'inserted') AS inserted,
    (SELECT count(*) FROM changes WHERE change = 'replaced') AS replaced,
    (SELECT count(*) FROM changes WHERE change = 'unchanged') AS unchanged
FROM listings"""

UPSERT_CALENDAR_HISTORY = f"SELECT *, {_RATE_EXPRESSIONS} FROM {_MERGED_HISTORY}"

MERGE_CALENDARS_FROM_SCRATCH = f"""
WITH sizes AS (
    SELECT {_DOCUMENT_COUNTS}, (SELECT count(*) FROM {deduplicate_calendar_rows("listings")}) AS keys
    FROM listings)
SELECT 1::BIGINT AS run_no, source_documents, calendar_documents, keys AS inserted,
    0::BIGINT AS replaced, 0::BIGINT AS unchanged, keys AS rows_stored FROM sizes
UNION ALL SELECT 2, source_documents, calendar_documents, 0, 0, keys, keys FROM sizes
UNION ALL SELECT 3, 0, 0, 0, 0, 0, keys FROM sizes"""

_KEY_VERSIONS = f"""
    SELECT {_KEY_COLUMNS}, snapshot_no, {_PAYLOAD_STRUCT} AS payload FROM {calendar_rows("listing_feed")}
    QUALIFY 1 = row_number() OVER (PARTITION BY {_KEY_COLUMNS}, snapshot_no
        ORDER BY {order_desc_nulls_last("delivered_at", *CALENDAR_PAYLOAD)})
    UNION ALL SELECT {_KEY_COLUMNS}, NULL, {_PAYLOAD_STRUCT} FROM calendars"""

BACKFILL_CALENDARS = f"""
WITH versions AS ({_KEY_VERSIONS}),
changes AS (
    SELECT snapshot_no, count(*) AS keys, count(*) FILTER (place = 1) AS new_keys,
        count(*) FILTER (place > 1 AND payload IS NOT DISTINCT FROM previous) AS same_keys
    FROM (SELECT *, row_number() OVER w AS place, lag(payload) OVER w AS previous FROM versions
          WINDOW w AS (PARTITION BY {_KEY_COLUMNS} ORDER BY snapshot_no NULLS FIRST))
    GROUP BY snapshot_no)
SELECT sizes.*, coalesce(new_keys, 0) AS inserted,
    coalesce(keys - new_keys - same_keys, 0) AS replaced, coalesce(same_keys, 0) AS unchanged,
    ((SELECT count(*) FROM calendars)
        + sum(coalesce(new_keys, 0)) OVER (ORDER BY snapshot_no))::BIGINT AS rows_stored
FROM (SELECT snapshot_no, {_DOCUMENT_COUNTS} FROM listing_feed GROUP BY snapshot_no) sizes
LEFT JOIN changes USING (snapshot_no)"""

COMPACT_CALENDAR_HISTORY = f"""
WITH writes AS (
    SELECT {_KEY_COLUMNS}, snapshot_no AS written_in, unnest(payload) FROM ({_KEY_VERSIONS})
    QUALIFY payload IS DISTINCT FROM
        lag(payload) OVER (PARTITION BY {_KEY_COLUMNS} ORDER BY snapshot_no NULLS FIRST))
SELECT {_CALENDAR_COLUMNS}, written_in FROM writes
QUALIFY 1 = row_number() OVER (PARTITION BY {_KEY_COLUMNS} ORDER BY {order_desc_nulls_last("written_in")})"""


def _history_from_feed(condition: str) -> str:
    feed = f"(SELECT * FROM listing_feed WHERE {condition})"
    merged = merged_history(
        deduplicate_calendar_rows(feed, "snapshot_no", "delivered_at")
    )
    return f"(SELECT *, {_PAYLOAD_STRUCT} AS payload FROM ({merged}))"


WITHDRAW_SNAPSHOT = f"""
SELECT {_CALENDAR_COLUMNS}, CASE WHEN kept.listing_id IS NULL THEN 'deleted' ELSE 'restored' END AS change
FROM (SELECT {_KEY_COLUMNS}, payload FROM {_history_from_feed("true")}) whole
LEFT JOIN {_history_from_feed("snapshot_no <> 2")} kept USING ({_KEY_COLUMNS})
WHERE whole.payload IS DISTINCT FROM kept.payload"""

REFRESH_MONTHLY_UNAVAILABILITY = room_type_rates(_MERGED_HISTORY)

LISTING_AVAILABILITY_CHANGES = f"""
SELECT {_KEY_COLUMNS}, scrape_date, scrape_date - lag(scrape_date) OVER w AS days_since_previous,
    TRY_CAST(availability_30::HUGEINT - lag(availability_30) OVER w AS BIGINT) AS change_30,
    TRY_CAST(availability_365::HUGEINT - lag(availability_365) OVER w AS BIGINT) AS change_365
FROM {_DATED_SCRAPES} WINDOW w AS ({_TIMELINE_WINDOW})"""

CLOSED_CALENDAR_SPELLS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({_TIMELINE_WINDOW}) AS place,
        count(*) OVER (PARTITION BY listing_id) AS places
    FROM {_DATED_SCRAPES}),
closed AS (
    SELECT *, place - row_number() OVER ({_TIMELINE_WINDOW}) AS run
    FROM numbered WHERE availability_365 = 0)
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY run) AS spell_no,
    min(scrape_date) AS first_date, max(scrape_date) AS last_date, count(*) AS scrapes,
    max(place) = max(places) AS is_ongoing
FROM closed GROUP BY listing_id, run HAVING count(*) >= 2"""

DELISTED_LISTINGS = f"""
SELECT listing_id, count(*) AS history_rows, min({SCRAPE_DATE}) AS first_date,
    max({SCRAPE_DATE}) AS last_date
FROM calendars ANTI JOIN (SELECT id FROM listings) ON id = listing_id GROUP BY listing_id"""

MONTH_END_MARKET = f"""
WITH periods AS (
    SELECT *, count(*) FILTER (pause > 120) OVER (ORDER BY scrape_date) AS period
    FROM (SELECT *, scrape_date - lag(scrape_date) OVER (ORDER BY scrape_date) AS pause
          FROM {_DATED_SCRAPES})),
sizes AS (SELECT period, count(*) AS size, max(scrape_date) AS period_last FROM periods GROUP BY 1),
observed AS (
    SELECT * FROM periods JOIN sizes USING (period)
    WHERE size > (SELECT least(ceil(0.001 * sum(size)), max(size) - 1) FROM sizes)),
month_ends AS (
    SELECT *, last_day(scrape_date + to_months(unnest([0, 1, 2, 3, 4]))) AS month_end
    FROM observed),
standing AS (
    SELECT * FROM month_ends
    WHERE month_end - scrape_date <= 120
        AND month_end <= last_day(period_last)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY listing_id, month_end ORDER BY scrape_date DESC, calendar_last_scraped DESC))
SELECT date_trunc('month', month_end)::DATE AS mois, room_type, count(*) AS listings,
    count(*) FILTER (availability_365 = 0) AS closed_calendars,
    {mean_rate("availability_30", 30)} AS mean_rate_30_pct,
    (SELECT count(*) FROM periods) - (SELECT count(*) FROM observed) AS scrapes_outside_window
FROM standing GROUP BY 1, 2"""


def _unavailable_pct(availability_col: str, num_days: int) -> str:
    numerator = f"(sum({num_days} - {availability_col}) FILTER (consistent) * 10000)"
    return f"{divide_half_even(numerator, f'count(*) FILTER (consistent) * {num_days}')} / 100"


BOOKING_CURVE = f"""
SELECT {SCRAPE_MONTH} AS mois_scraping, room_type, count(*) AS scrapes,
    count(*) FILTER (consistent) AS consistent_scrapes,
    {_unavailable_pct("month_1", 30)} AS taken_1_30_pct, {_unavailable_pct("month_2", 30)} AS taken_31_60_pct,
    {_unavailable_pct("month_3", 30)} AS taken_61_90_pct, {_unavailable_pct("rest", 275)} AS taken_91_365_pct
FROM (SELECT *, availability_30::HUGEINT AS month_1,
          availability_60::HUGEINT - availability_30 AS month_2,
          availability_90::HUGEINT - availability_60 AS month_3,
          availability_365::HUGEINT - availability_90 AS rest,
          month_1 BETWEEN 0 AND 30 AND month_2 BETWEEN 0 AND 30 AND month_3 BETWEEN 0 AND 30
              AND rest BETWEEN 0 AND 275 AS consistent
      FROM calendars)
GROUP BY 1, 2"""
