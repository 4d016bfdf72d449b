"""Synthetic input tables for tests, randomly sampled from pools of edge-case values."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from typing import Any

from roomtally.schema import AVAILABILITY_COLUMNS, LISTING_COLUMNS

TEXTS = [
    *(None, "", " ", "NULL", "a,b", 'say "hi"', '"'),
    *("two\nlines", "back\\slash\\", " pad ", "#1"),
]
CATEGORIES = [
    None,
    "",
    "inconnu",
    "Loft",
    "loft",
    "Loft ",
    "Opéra",
    "Ope\u0301ra",
    "ｚ",
    "🏠",
]
FLAGS = [
    None,
    "",
    "t",
    "t",
    "f",
    "f",
    "T",
    "F",
    "true",
    "tRuE",
    "Yes",
    "y",
    "1",
    "0",
    " t",
    "t\n",
]
INTEGERS = [
    *map(
        str,
        (
            0,
            0,
            1,
            7,
            15,
            29,
            30,
            31,
            400,
            -3,
            2**31 - 1,
            2**31,
            2**63 - 1,
            -(2**63),
            2**63,
        ),
    ),
    *(
        None,
        "",
        "007",
        "+5",
        "-0",
        " 12",
        "12\n",
        "12.0",
        "1e2",
        "1,204",
        "１２",
        "-",
        "n/a",
    ),
]
DATES = [
    *(
        "2023-01-31",
        "2023-12-31",
        "2024-01-09",
        "2024-1-9",
        "2024-02-29",
        "2024-03-01",
        "1500-1-1",
    ),
    *(
        "",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-01-09 10:00",
        "2024-01-09\n",
        "2024",
    ),
]
PRICES = [
    None,
    "",
    "85.50",
    "-3",
    "1.2e2",
    "1E-2",
    "5.",
    ".5",
    "85,50",
    "€90",
    "NaN",
    "1d",
]
LISTING_IDS = [None, "", " 7", "07", *map(str, range(1, 60))]
HOST_IDS = [None, "", " ", "h", "01", *map(str, range(1, 30))]
AVAILABLE_DAYS = [None, 0, 0, 0, 0, 1, 7, 15, 30, 400, -3, 2**31]

COLUMN_VALUE_POOLS = {
    **dict.fromkeys(LISTING_COLUMNS, TEXTS),
    **dict.fromkeys(
        ("neighbourhood_cleansed", "property_type", "room_type"), CATEGORIES
    ),
    **dict.fromkeys(
        ("host_is_superhost", "has_availability", "instant_bookable"), FLAGS
    ),
    # Availability near the 64-bit limit gives rates without two-decimal precision; tested separately.
    **dict.fromkeys(
        AVAILABILITY_COLUMNS.values(),
        [text for text in INTEGERS if len(text or "") < 19],
    ),
    "id": LISTING_IDS,
    "host_id": HOST_IDS,
    "number_of_reviews": INTEGERS,
    "calendar_last_scraped": [None, *DATES],
    "price": PRICES,
}


def _generate_listings(
    rng: random.Random, count: int, **overrides: Any
) -> list[dict[str, Any]]:
    listings = [
        {name: rng.choice(pool) for name, pool in COLUMN_VALUE_POOLS.items()}
        for _ in range(count)
    ]
    return [listing | overrides for listing in listings]


def _generate_host_listings(
    rng: random.Random, host_id: str, count: int
) -> list[dict[str, Any]]:
    listings = _generate_listings(rng, count, host_id=host_id)
    return [listing | {"id": f"{host_id}-{n}"} for n, listing in enumerate(listings)]


def _generate_snapshot(rng: random.Random) -> list[dict[str, Any]]:
    base_rows = _generate_listings(rng, 80)
    duplicate_key_rows = _generate_listings(
        rng, 40, id="1", host_id="1", calendar_last_scraped="2024-01-09"
    )
    threshold_rows = _generate_host_listings(rng, "100", 100) + _generate_host_listings(
        rng, "101", 101
    )
    blank_rows = [
        dict.fromkeys(COLUMN_VALUE_POOLS),
        dict.fromkeys(COLUMN_VALUE_POOLS, ""),
    ]
    return base_rows + base_rows[:20] + duplicate_key_rows + threshold_rows + blank_rows


def _generate_feed(rng: random.Random) -> list[dict[str, Any]]:
    snapshots = {snapshot_no: _generate_snapshot(rng) for snapshot_no in (2, 3, 7, 10)}
    snapshots[5] = _generate_listings(rng, 3, id=None, host_id=None)
    start_time = datetime(2024, 1, 15, 23, 59, 59, 999_999, tzinfo=UTC)
    delivery_times = [
        start_time + timedelta(days=days, microseconds=n)
        for days in range(4)
        for n in range(2)
    ]
    return [
        record
        | {"snapshot_no": snapshot_no, "delivered_at": rng.choice(delivery_times)}
        for snapshot_no, records in snapshots.items()
        for record in records
    ]


def _generate_calendars(rng: random.Random) -> list[dict[str, Any]]:
    return [
        {"listing_id": listing_id, "calendar_last_scraped": scrape_date}
        | {"room_type": rng.choice(CATEGORIES), "property_type": rng.choice(TEXTS)}
        | {name: rng.choice(AVAILABLE_DAYS) for name in AVAILABILITY_COLUMNS.values()}
        for listing_id in [*LISTING_IDS[1:], "gone", "gone too"]
        for scrape_date in rng.sample(DATES, rng.randint(1, len(DATES)))
    ]


def _generate_csv(rng: random.Random, header: list[str], **dialect: Any) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **({"lineterminator": "\n"} | dialect))
    records = [
        [listing.get(name, "x") for name in header]
        for listing in _generate_listings(rng, 25)
    ]
    ragged_rows = [
        records[0][:2],
        records[1] + ["more"],
        [],
        [""] * len(header),
        [""] * 30 + ["late"],
    ]
    writer.writerows([header, *records[:10], *ragged_rows, *records[10:]])
    return buffer.getvalue()


def _generate_drop_files(rng: random.Random) -> list[dict[str, Any]]:
    columns = list(LISTING_COLUMNS)
    texts = {
        "plain.csv": _generate_csv(rng, columns),
        "reordered copy.v2.csv": _generate_csv(rng, columns[::-1]),
        "marked [1] 100%.csv": "\ufeff"
        + _generate_csv(rng, columns, quoting=csv.QUOTE_ALL),
        "Windows.csv": _generate_csv(rng, columns, lineterminator="\r\n"),
        "été.csv": _generate_csv(rng, ["minimum_nights", *columns[:17]]).rstrip("\n"),
        "scraped at 10:00.csv": _generate_csv(rng, columns),
        "header.csv": ",".join(columns),
        "empty.csv": "",
        "upper.CSV": _generate_csv(rng, columns),
        "cut.csv.tmp": 'id,name\n1,"cut',
        "archive/old.csv": _generate_csv(rng, columns),
        "notes.txt": "one\rline",
    }
    files = {path: text.encode() for path, text in texts.items()}
    files["legacy/old.csv"] = _generate_csv(rng, columns, delimiter=";").encode(
        "latin-1", "replace"
    )
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]


def tables(seed: int = 1) -> dict[str, list[dict[str, Any]]]:
    """Generate records for all four input tables."""
    rng = random.Random(seed)
    return {
        "listings": _generate_snapshot(rng),
        "calendars": _generate_calendars(rng),
        "listing_feed": _generate_feed(rng),
        "drop_files": _generate_drop_files(rng),
    }
