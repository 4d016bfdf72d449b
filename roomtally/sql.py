"""Shared parts of the DuckDB statements that restate the queries.

Each package's ``sql`` module says in plain SQL what its queries return, and the tests compare the
two. No job runs these statements.
"""

from roomtally.schema import (
    AVAILABILITY_COLUMNS,
    CALENDAR_PAYLOAD,
    HORIZONS,
    MEAN_RATE_COLUMNS,
)

QUARTIER = "coalesce(neighbourhood_cleansed, 'inconnu')"
ROOM_TYPE = "coalesce(room_type, 'inconnu')"
IS_INSTANT = "lower(instant_bookable) IN ('t', 'true', '1', 'yes', 'y')"
HOST_CATEGORY = """CASE lower(host_is_superhost)
    WHEN 't' THEN 'superhost' WHEN 'f' THEN 'non_superhost' ELSE 'inconnu' END"""
SIZE_BAND = """CASE WHEN size > 100 THEN '101+' WHEN size > 10 THEN '11-100'
    WHEN size > 1 THEN '2-10' ELSE '1' END"""
SCRAPE_DATE = """CASE
    WHEN regexp_full_match(calendar_last_scraped, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND calendar_last_scraped NOT LIKE '0000%'
    THEN try_strptime(calendar_last_scraped, '%Y-%m-%d')::DATE END"""
SCRAPE_MONTH = f"date_trunc('month', {SCRAPE_DATE})::DATE"
PRICE = """CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(price AS DOUBLE) END"""


def try_cast_integer(text: str, data_type: str = "BIGINT") -> str:
    """The integer that ``text`` spells, or null."""
    spelt = f"regexp_full_match({text}, '[+-]?[0-9]+')"
    return f"CASE WHEN {spelt} THEN TRY_CAST({text} AS {data_type}) END"


def divide_half_even(numerator: str, denominator: str) -> str:
    """The quotient rounded with ties to even, in 128-bit integers."""
    size = f"abs(({numerator})::HUGEINT)"
    divisor = f"nullif({denominator}, 0)"
    goes_up = f"2 * ({size} % {divisor}) + ({size} // {divisor}) % 2 > {divisor}"
    return f"(sign({numerator}) * ({size} // {divisor} + ({goes_up})::INTEGER))"


def hundredths(free_days: str, horizon: int) -> str:
    """An unavailability rate in whole hundredths of a per cent."""
    return divide_half_even(f"({horizon} - {free_days}::HUGEINT) * 10000", str(horizon))


def mean_rate(free_days: str, horizon: int) -> str:
    """The rounded mean of rounded unavailability rates."""
    total = f"sum({hundredths(free_days, horizon)})"
    return f"{divide_half_even(total, f'count({free_days})')} / 100"


def percentage(part: str, whole: str) -> str:
    """A rounded percentage, 0 without a base."""
    return f"coalesce({divide_half_even(f'{part} * 10000', whole)} / 100, 0)"


def order_desc_nulls_last(*columns: str) -> str:
    """An ordering that puts the greatest row first, nulls being lowest."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def with_integer_columns(table: str) -> str:
    """A table of listings with its free days and its review count as integers."""
    names = (*AVAILABILITY_COLUMNS.values(), "number_of_reviews")
    return f"(SELECT * REPLACE ({', '.join(f'{try_cast_integer(n)} AS {n}' for n in names)}) FROM {table})"


def calendar_rows(table: str) -> str:
    """The listings that have a calendar key, typed, with their id as ``listing_id``."""
    return f"""(SELECT id AS listing_id, * FROM {with_integer_columns(table)}
        WHERE id IS NOT NULL AND calendar_last_scraped IS NOT NULL)"""


def deduplicate_calendar_rows(table: str, *precedence: str) -> str:
    """Of :func:`calendar_rows`, the greatest per key in ``precedence`` and then in payload."""
    return f"""(SELECT * FROM {calendar_rows(table)} QUALIFY 1 = row_number() OVER (
        PARTITION BY listing_id, calendar_last_scraped
        ORDER BY {order_desc_nulls_last(*precedence, *CALENDAR_PAYLOAD)}))"""


def room_type_rates(rows: str) -> str:
    """The monthly room-type report of rows whose free days are integers."""
    means = ", ".join(
        f"{mean_rate(AVAILABILITY_COLUMNS[n], n)} AS {MEAN_RATE_COLUMNS[n]}"
        for n in HORIZONS
    )
    return f"""
        SELECT {SCRAPE_MONTH} AS mois_scraping, room_type, count(*) AS nombre_annonces, {means}
        FROM {rows} GROUP BY 1, 2"""


def top_ten_neighbourhoods(rows: str) -> str:
    """The monthly ranking of rows that have ``mois``, ``quartier`` and ``availability_30``."""
    return f"""
        SELECT *, row_number() OVER (
            PARTITION BY mois ORDER BY taux_moyen_reservation_estime_pct DESC, quartier
        ) AS rang_mois
        FROM (SELECT mois, quartier, count(*) AS nombre_logements,
                  {mean_rate("availability_30", 30)} AS taux_moyen_reservation_estime_pct
              FROM {rows} GROUP BY 1, 2)
        QUALIFY rang_mois <= 10 ORDER BY mois, rang_mois"""
