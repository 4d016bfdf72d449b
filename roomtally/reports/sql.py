"""DuckDB SQL equivalents of the reports, defining their expected results."""

from roomtally.schema import AVAILABILITY_COLUMNS
from roomtally.sql import (
    HOST_CATEGORY,
    IS_INSTANT,
    PRICE,
    QUARTIER,
    ROOM_TYPE,
    SCRAPE_DATE,
    SCRAPE_MONTH,
    SIZE_BAND,
    hundredths,
    try_cast_integer,
    mean_rate,
    percentage,
    room_type_rates,
    top_ten_neighbourhoods,
    with_integer_columns,
)

_TYPED_LISTINGS = with_integer_columns("listings")
_REVIEW_SORT_KEY = f"coalesce({try_cast_integer('number_of_reviews', 'INTEGER')}, 0)"
_MEDIAN_REVIEWS = "median(number_of_reviews::DOUBLE)"
_HOSTS = """(
    SELECT host_id, count(*) AS size, count(*) FILTER (host_is_superhost = 't') > 0 AS is_superhost
    FROM listings WHERE host_id <> '' GROUP BY host_id)"""
_SCRAPES_WITH_NEIGHBOURHOOD = f"""(
    SELECT mois, {QUARTIER} AS quartier, scrapes.availability_30
    FROM (SELECT *, {SCRAPE_MONTH} AS mois FROM calendars) scrapes JOIN listings ON id = listing_id
    WHERE mois IS NOT NULL AND scrapes.availability_30 IS NOT NULL)"""

LISTING_COUNT = "SELECT count(*) AS count FROM listings"

AVAILABLE_LISTING_COUNT = """
SELECT 'Logements avec dispo' AS label, count(*) AS count
FROM listings WHERE has_availability = 't'"""

INSTANT_BOOKABLE_SHARE = f"""
SELECT count(*) AS total_annonces, count(*) FILTER ({IS_INSTANT}) AS instant_bookable_annonces,
    {percentage("instant_bookable_annonces", "total_annonces")} AS pourcentage_instant_bookable
FROM listings"""

LISTINGS_BY_PROPERTY_TYPE = (
    "SELECT property_type, count(*) AS count FROM listings GROUP BY 1"
)

LISTINGS_BY_NEIGHBOURHOOD = f"""
SELECT quartier, nombre_logements,
    {percentage("nombre_logements", "total")} AS pourcentage_logements
FROM (SELECT {QUARTIER} AS quartier, count(*) AS nombre_logements, sum(count(*)) OVER () AS total
      FROM listings GROUP BY 1)
ORDER BY nombre_logements DESC, quartier"""

TYPED_LISTINGS = f"""
SELECT id, {SCRAPE_DATE} AS scrape_date, {SCRAPE_MONTH} AS scrape_month,
    {", ".join(AVAILABILITY_COLUMNS.values())}, number_of_reviews,
    coalesce(TRY_CAST(number_of_reviews AS INTEGER), 0) AS number_of_reviews_int,
    {PRICE} AS price,
    coalesce(has_availability = 't', false) AS is_available,
    coalesce({IS_INSTANT}, false) AS is_instant, {HOST_CATEGORY} AS categorie_hote
FROM {_TYPED_LISTINGS}"""

DISTINCT_HOST_COUNT = f"SELECT count(*) AS count FROM {_HOSTS}"

SUPERHOST_COUNT = (
    f"SELECT count(*) AS nb_hotes_superhost FROM {_HOSTS} WHERE is_superhost"
)

SUPERHOST_SHARE = f"""
SELECT count(*) AS total_hotes, count(*) FILTER (is_superhost) AS hotes_superhost,
    {percentage("hotes_superhost", "total_hotes")} AS pourcentage_superhost
FROM {_HOSTS}"""

LARGE_HOSTS = f"""
SELECT host_id, host_name, host_url, size AS annonces_dans_collection
FROM {_HOSTS} JOIN listings USING (host_id) WHERE size > 100
QUALIFY 1 = row_number() OVER (
    PARTITION BY host_id ORDER BY id NULLS LAST, host_name NULLS FIRST, host_url NULLS FIRST)
ORDER BY size DESC, host_id"""

LARGE_HOST_SHARE = f"""
SELECT count(*) AS total_hotes, count(*) FILTER (size > 100) AS hotes_plus_100,
    {percentage("hotes_plus_100", "total_hotes")} AS pourcentage_hotes_plus_100
FROM {_HOSTS}"""

LARGE_HOST_FACETS = f"""
SELECT coalesce((
    SELECT list(struct_pack(host_id, annonces_dans_collection := size) ORDER BY size DESC, host_id)
    FROM {_HOSTS} WHERE size > 100), []) AS hotes, *
FROM ({LARGE_HOST_SHARE})"""

HOST_SIZE_BANDS = f"""
SELECT * EXCLUDE (all_hosts, all_rows), {percentage("hosts", "all_hosts")} AS hosts_pct,
    {percentage("listing_rows", "all_rows")} AS listings_pct
FROM (SELECT {SIZE_BAND} AS size_band,
          count(*) AS hosts, sum(size)::BIGINT AS listing_rows,
          count(*) FILTER (is_superhost) AS superhosts,
          sum(count(*)) OVER () AS all_hosts, sum(sum(size)) OVER () AS all_rows
      FROM {_HOSTS} GROUP BY 1)"""

HOST_CONCENTRATION_BY_NEIGHBOURHOOD = f"""
SELECT quartier, sum(here)::BIGINT AS listing_rows, count(*) AS hosts,
    coalesce(sum(here) FILTER (size > 100), 0)::BIGINT AS large_host_rows,
    {percentage("large_host_rows", "listing_rows")} AS large_host_pct,
    first(host_id ORDER BY here DESC, host_id) AS top_host_id, max(here) AS top_host_rows
FROM (SELECT {QUARTIER} AS quartier, host_id, count(*) AS here FROM listings GROUP BY 1, 2)
JOIN {_HOSTS} USING (host_id) GROUP BY quartier"""

HOST_PROFILES = f"""
SELECT host_id, count(*) AS listing_rows, count(DISTINCT id) AS distinct_listings,
    count(DISTINCT {QUARTIER}) AS neighbourhoods, count(*) FILTER ({IS_INSTANT}) AS instant_rows,
    count(*) FILTER (host_is_superhost = 't') > 0 AS is_superhost,
    {_MEDIAN_REVIEWS} AS median_reviews, {mean_rate("availability_30", 30)} AS mean_rate_30_pct
FROM {_TYPED_LISTINGS} WHERE host_id <> '' GROUP BY host_id"""

MOST_REVIEWED_LISTINGS = f"""
SELECT id, name, listing_url, number_of_reviews, {_REVIEW_SORT_KEY} AS number_of_reviews_int
FROM listings ORDER BY 5 DESC, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST LIMIT 5"""

MOST_REVIEWED_PER_HOST = f"""
SELECT host_id, row_number() OVER (
        PARTITION BY host_id ORDER BY {_REVIEW_SORT_KEY} DESC, id NULLS LAST) AS host_rank,
    id, {_REVIEW_SORT_KEY} AS number_of_reviews_int
FROM listings WHERE host_id <> '' QUALIFY host_rank <= 5"""

LISTINGS_RANKED_BY_REVIEWS = f"""
SELECT row_number() OVER (ORDER BY {_REVIEW_SORT_KEY} DESC, id NULLS LAST) AS review_rank,
    id, {_REVIEW_SORT_KEY} AS number_of_reviews_int
FROM listings ORDER BY review_rank"""

MEDIAN_REVIEWS = f"""
SELECT count(number_of_reviews) AS nombre_logements, {_MEDIAN_REVIEWS} AS mediane_nombre_avis
FROM {_TYPED_LISTINGS}"""

MEDIAN_REVIEWS_BY_HOST_CATEGORY = f"""
SELECT {HOST_CATEGORY} AS categorie_hote, count(*) AS nombre_logements,
    {_MEDIAN_REVIEWS} AS mediane_nombre_avis
FROM {_TYPED_LISTINGS} WHERE number_of_reviews IS NOT NULL GROUP BY 1 ORDER BY 3 DESC, 1"""

UNAVAILABILITY_BY_ROOM_TYPE = (
    f"{room_type_rates(_TYPED_LISTINGS)} ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"
)

PUBLISH_UNAVAILABILITY_REPORT = f"""
SELECT row_number() OVER (ORDER BY mois_scraping NULLS FIRST, room_type NULLS FIRST) AS record_no, *
FROM ({room_type_rates(_TYPED_LISTINGS)}) ORDER BY record_no"""

TOP_NEIGHBOURHOODS_BY_MONTH = top_ten_neighbourhoods(_SCRAPES_WITH_NEIGHBOURHOOD)

NEIGHBOURHOOD_RATE_TREND = f"""
WITH rates AS (
    SELECT quartier, mois, count(*) AS nombre_logements,
        {mean_rate("availability_30", 30)} AS mean_rate_30_pct
    FROM {_SCRAPES_WITH_NEIGHBOURHOOD} GROUP BY 1, 2)
SELECT rates.*, round(rates.mean_rate_30_pct - m.mean_rate_30_pct, 2) AS month_change,
    round(rates.mean_rate_30_pct - y.mean_rate_30_pct, 2) AS year_change
FROM rates
LEFT JOIN rates m ON m.quartier = rates.quartier AND m.mois = rates.mois - INTERVAL 1 MONTH
LEFT JOIN rates y ON y.quartier = rates.quartier AND y.mois = rates.mois - INTERVAL 12 MONTH"""

HISTORY_WITH_NEIGHBOURHOOD = f"""
SELECT listing_id, calendar_last_scraped, {SCRAPE_MONTH} AS mois, quartier,
    {hundredths("availability_30", 30)} / 100 AS taux_reservation_estime_pct
FROM calendars LEFT JOIN (SELECT id, {QUARTIER} AS quartier FROM listings) ON id = listing_id"""

NEIGHBOURHOOD_SCORECARD = f"""
SELECT quartier, listing_rows, available_rows,
    {percentage("instant", "listing_rows")} AS instant_pct, hosts,
    {percentage("superhosts", "hosts")} AS superhost_pct, median_reviews, mean_rate_30_pct
FROM (SELECT {QUARTIER} AS quartier, count(*) AS listing_rows,
          count(*) FILTER (has_availability = 't') AS available_rows,
          count(*) FILTER ({IS_INSTANT}) AS instant, count(DISTINCT nullif(host_id, '')) AS hosts,
          count(DISTINCT nullif(host_id, '')) FILTER (host_is_superhost = 't') AS superhosts,
          {_MEDIAN_REVIEWS} AS median_reviews,
          {mean_rate("availability_30", 30)} AS mean_rate_30_pct
      FROM {_TYPED_LISTINGS} GROUP BY 1)"""

MARKET_SUBTOTALS = f"""
SELECT CASE WHEN quartier IS NULL AND room_type IS NULL THEN 'total'
        WHEN quartier IS NULL THEN 'room_type' WHEN room_type IS NULL THEN 'quartier'
        ELSE 'both' END AS grain,
    quartier, room_type, count(*) AS listing_rows, count(DISTINCT nullif(host_id, '')) AS hosts,
    {_MEDIAN_REVIEWS} AS median_reviews
FROM (SELECT {QUARTIER} AS quartier, {ROOM_TYPE} AS room_type, host_id,
          number_of_reviews FROM {_TYPED_LISTINGS})
GROUP BY CUBE (quartier, room_type) HAVING count(*) > 0"""

PRICE_QUARTILES = f"""
SELECT {QUARTIER} AS quartier, {ROOM_TYPE} AS room_type, count(cents) AS priced_rows,
    count(*) - count(cents) AS unpriced_rows,
    quantile_cont(cents, 0.25) / 100 AS price_q1, quantile_cont(cents, 0.5) / 100 AS price_median,
    quantile_cont(cents, 0.75) / 100 AS price_q3
FROM (SELECT *, round_even({PRICE} * 100, 0) AS rounded,
          CASE WHEN rounded >= 1 AND isfinite(rounded) THEN rounded END AS cents FROM listings)
GROUP BY 1, 2"""


def _column_audit_sql(column: str, well_formed: str, in_range: str = "true") -> str:
    return f"""
    SELECT '{column}' AS column_name, count(*) FILTER (coalesce({column}, '') = '') AS missing,
        count(*) FILTER ({column} <> '' AND NOT ({well_formed})) AS malformed,
        count(*) FILTER ({well_formed} AND NOT ({in_range})) AS out_of_range,
        count(*) FILTER ({well_formed} AND {in_range}) AS valid
    FROM listings"""


def _count_column_audit_sql(column: str, max_value: int) -> str:
    value = try_cast_integer(column)
    return _column_audit_sql(
        column, f"{value} IS NOT NULL", f"{value} BETWEEN 0 AND {max_value}"
    )


LISTING_QUALITY_AUDIT = " UNION ALL ".join(
    [
        *(
            _column_audit_sql(name, f"regexp_full_match({name}, '[0-9]+')")
            for name in ("id", "host_id")
        ),
        *(
            _column_audit_sql(name, f"{name} IN ('t', 'f')")
            for name in ("has_availability", "host_is_superhost", "instant_bookable")
        ),
        _column_audit_sql("calendar_last_scraped", f"{SCRAPE_DATE} IS NOT NULL"),
        *(
            _count_column_audit_sql(name, days)
            for days, name in AVAILABILITY_COLUMNS.items()
        ),
        _count_column_audit_sql("number_of_reviews", 2**31 - 1),
    ]
)
