"""Column names and schemas for the input and output tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Each scrape reports the number of available days over the next 30, 60, 90 and 365 days.
HORIZONS = (30, 60, 90, 365)
AVAILABILITY_COLUMNS = {days: f"availability_{days}" for days in HORIZONS}
RATE_COLUMNS = {days: f"unavailability_rate_{days}_pct" for days in HORIZONS}
MEAN_RATE_COLUMNS = {
    days: f"taux_moyen_indisponibilite_{days}_pct" for days in HORIZONS
}

# The reports depend on these columns, so every input file should include them.
REQUIRED_LISTING_COLUMNS = (
    "id",
    "name",
    "listing_url",
    "host_id",
    "host_name",
    "host_url",
    "host_is_superhost",
    "neighbourhood_cleansed",
    "property_type",
    "room_type",
    "has_availability",
    *AVAILABILITY_COLUMNS.values(),
    "calendar_last_scraped",
    "number_of_reviews",
    "instant_bookable",
)
LISTING_COLUMNS = (*REQUIRED_LISTING_COLUMNS, "price", "description")

# The history key uses the raw scrape date string, so two formats of one date are distinct keys.
CALENDAR_KEY = ("listing_id", "calendar_last_scraped")
# Non-key columns, in the order used to break ties between conflicting rows with the same key.
CALENDAR_PAYLOAD = (*AVAILABILITY_COLUMNS.values(), "room_type", "property_type")
# Hash of the other twelve columns of a history row.
HASH_COLUMN = "payload_hash"
# Ordering columns for feed records; greater values mean a more recent record.
DELIVERY_ORDER = ("snapshot_no", "delivered_at")


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Return a nullable field of ``data_type`` for each name."""
    return [StructField(name, data_type) for name in names]


_DELIVERY_FIELDS = fields(LongType(), "snapshot_no") + fields(
    TimestampType(), "delivered_at"
)

# Listings are stored as raw strings; each job casts the columns it needs.
LISTINGS_SCHEMA = StructType(fields(StringType(), *LISTING_COLUMNS))
LISTING_FEED_SCHEMA = StructType(
    fields(StringType(), *REQUIRED_LISTING_COLUMNS) + _DELIVERY_FIELDS
)
DROP_FILES_SCHEMA = StructType(
    fields(StringType(), "file_path") + fields(BinaryType(), "file_bytes")
)
CALENDARS_SCHEMA = StructType(
    fields(
        StringType(),
        "listing_id",
        "room_type",
        "property_type",
        "calendar_last_scraped",
    )
    + fields(LongType(), *AVAILABILITY_COLUMNS.values())
)
HISTORY_SCHEMA = StructType(
    CALENDARS_SCHEMA.fields
    + fields(DoubleType(), *RATE_COLUMNS.values())
    + fields(StringType(), HASH_COLUMN)
)

INPUT_TABLES = {
    "listings": LISTINGS_SCHEMA,
    "calendars": CALENDARS_SCHEMA,
    "listing_feed": LISTING_FEED_SCHEMA,
    "drop_files": DROP_FILES_SCHEMA,
}
