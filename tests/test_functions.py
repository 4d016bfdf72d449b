"""Tests for column expressions, using exact arithmetic and the standard library as references."""

import hashlib
import json
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from roomtally.functions import labels, parsing, rates
from roomtally.functions.fingerprint import with_fingerprint
from roomtally.schema import HORIZONS
from tests.support import rows, settings


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in rows(df.select(expression))]


def exact_occupancy_basis_points(free_days, horizon):
    return round(Fraction((horizon - free_days) * 10_000, horizon))


INVALID_INTEGERS = [
    None,
    "",
    " 12",
    "12 ",
    "12\n",
    "12.0",
    "1e2",
    "1,204",
    "１２",
    "-",
    "+-1",
    "0x1",
]
CONVERSION_CASES = {
    parsing.parse_long: {
        "+5": 5,
        "-3": -3,
        "007": 7,
        "2147483648": 2**31,
        str(-(2**63)): -(2**63),
    }
    | dict.fromkeys([*INVALID_INTEGERS, str(2**63)]),
    parsing.parse_int_or_zero: {"+5": 5, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    | dict.fromkeys([*INVALID_INTEGERS, "2147483648"], 0),
    parsing.parse_double: {"85.50": 85.5, "-3": -3.0, "1.2e2": 120.0, "+1E-2": 0.01}
    | dict.fromkeys(
        [None, "", "5.", ".5", " 1", "85,50", "€90", "NaN", "Infinity", "1d"]
    ),
    parsing.parse_date: {"2024-02-29": date(2024, 2, 29), "2024-2-9": date(2024, 2, 9)}
    | dict.fromkeys(
        [None, "2023-02-29", "2024/06/01", "2024-06-01 10:00", "2024", "0000-01-01"]
    ),
    parsing.parse_month: {"2024-2-29": date(2024, 2, 1), "2024-02": None},
    labels.is_set: {"t": True} | dict.fromkeys([None, "", "T", "true", " t"], False),
    labels.is_truthy: dict.fromkeys(["t", "T", "tRuE", "1", "YES", "y"], True)
    | dict.fromkeys([None, "", " t", "oui", "01", "yeſ"], False),
    labels.is_present: {" ": True, "0": True, "": False, None: False},
    labels.host_category: {"T": "superhost", "f": "non_superhost"}
    | dict.fromkeys([None, "true", "f "], "inconnu"),
    labels.or_unknown: {None: "inconnu", "": "", "Opéra": "Opéra"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("convert", CONVERSION_CASES)
def test_string_conversion_with_and_without_ansi_mode(spark, convert, ansi):
    cases = CONVERSION_CASES[convert]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(cases, evaluate_expression(spark, convert("x"), cases))) == cases
        )


@pytest.mark.parametrize("horizon", HORIZONS)
def test_rate_is_rounded_but_not_clamped(spark, horizon):
    free_days = [*range(-400, 800), 2**31]
    actual = evaluate_expression(
        spark, rates.unavailability_rate("x", horizon), [*free_days, None], "bigint"
    )
    assert actual == [
        *(exact_occupancy_basis_points(days, horizon) / 100 for days in free_days),
        None,
    ]


@pytest.mark.parametrize("horizon", HORIZONS)
def test_rate_hundredths_is_exact_across_int64_range(spark, horizon):
    free_days = [0, 1, -1, 10**9, 10**9 + 1, 2**53 + 1, 2**63 - 1, -(2**63)]
    actual = evaluate_expression(
        spark, rates.rate_hundredths("x", horizon), free_days, "bigint"
    )
    assert actual == [exact_occupancy_basis_points(days, horizon) for days in free_days]


@pytest.mark.parametrize(
    "free_days",
    [[0, 10], [0, 20], [30, 40], [None, 7], [2**63 - 1, -(2**63), 1], [31, 29, 30]],
)
def test_mean_rate_rounds_each_rate_and_the_mean_half_to_even(spark, free_days):
    non_null_rates = [
        exact_occupancy_basis_points(days, 30) for days in free_days if days is not None
    ]
    expected = round(Fraction(sum(non_null_rates), len(non_null_rates))) / 100
    assert evaluate_expression(
        spark, rates.mean_rate("x", 30), free_days, "bigint"
    ) == [expected]


def test_mean_rate_is_null_for_all_null_input(spark):
    assert evaluate_expression(spark, rates.mean_rate("x", 30), [None], "bigint") == [
        None
    ]


def test_percentage_distinguishes_rounding_ties_from_near_ties_for_large_counts(spark):
    trillion = 10**12
    cases = [
        (1, 32),
        (3, 32),
        (0, 0),
        (5, 5),
        (trillion, 32 * trillion),
        (trillion + 1, 32 * trillion + 31),
    ]
    df = spark.createDataFrame(cases, "part bigint, whole bigint")
    actual = rows(df.select(rates.percentage(col("part"), col("whole"))))
    assert actual == [(3.12,), (9.38,), (0.0,), (100.0,), (3.12,), (3.13,)]


def test_fingerprint_matches_sha256_of_stdlib_json(spark):
    # Synthetic, deliberately corrupted strings: control characters and text resembling escapes.
    texts = [
        None,
        "",
        "null",
        '[", "]',
        "é🏠\u2028",
        r"\u001F",
        "\\\x1f",
        "\x1f\x1f\x0b",
        "$1",
    ]
    texts += map(chr, range(128))
    numbers = [
        None,
        0.0,
        100.0,
        66.67,
        -0.27,
        9999999.99,
        1e7,
        -7158278726.67,
        1234567890123.4,
    ]
    records = [
        {
            "text": text,
            "count": [None, -(2**63), 7][i % 3],
            "Rate": numbers[i % len(numbers)],
        }
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(records, "text string, count bigint, Rate double")
    payloads = (
        json.dumps(record, sort_keys=True, ensure_ascii=False) for record in records
    )
    expected = [(hashlib.sha256(payload.encode()).hexdigest(),) for payload in payloads]
    assert rows(with_fingerprint(df, df.columns, "hash").select("hash")) == expected


def test_fingerprint_rejects_unsupported_column_type(spark):
    with pytest.raises(TypeError, match="day:date"):
        with_fingerprint(spark.sql("SELECT current_date() AS day"), ["day"], "hash")
