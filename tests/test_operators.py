"""Tests for the DataFrame operators: correctness and partition balance under key skew."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit

from roomtally.operators.aggregates import exact_median
from roomtally.operators.components import connected_components
from roomtally.operators.keyed import (
    InvalidKeyError,
    max_row_per_key,
    require_unique_key,
)
from roomtally.operators.ranking import number_rows, top_n_per_group
from roomtally.operators.skew import (
    COPIES_PER_SLICE,
    repeat_rows,
    with_group_aggregates,
)
from tests.support import LARGE_DATA_CONF, bag, get_partition_sizes, rows, settings


@pytest.fixture(autouse=True)
def planned_as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(0)
    groups = {key: [rng.randint(-5, 9) for _ in range(key)] for key in range(1, 30)}
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    result = exact_median(
        spark.createDataFrame(pairs, "key int, x bigint"), col("x"), ["key"]
    )
    assert sorted(rows(result)) == [
        (k, len(v), statistics.median(v)) for k, v in groups.items()
    ]


def test_number_rows_spreads_ties_across_partitions_and_preserves_order(spark):
    df = spark.range(0, 9000, 1, 16).select(least(col("id") % 300, lit(100)).alias("x"))
    numbered_df = number_rows(df, [desc("x")], "place")
    values = sorted((min(n % 300, 100) for n in range(9000)), reverse=True)
    assert rows(numbered_df) == list(enumerate(values, start=1))
    assert max(get_partition_sizes(numbered_df)) < 9000 / 4


def test_top_n_assigns_distinct_ranks_to_ties(spark):
    df = spark.createDataFrame(
        [("a", 1)] * 3 + [("a", 0), (None, 5)], "key string, x int"
    )
    top_df = top_n_per_group(df, ["key"], [desc("x")], 2, "place")
    assert bag(top_df) == Counter([("a", 1, 1), ("a", 1, 2), (None, 5, 1)])


def test_group_aggregates_are_added_to_every_row_of_a_hot_key_without_skew(spark):
    df = spark.range(8000).withColumn("key", least("id", lit(10)))
    result = with_group_aggregates(df, "key", "id", F.count("*").alias("size"))
    assert bag(result.select("key", "size")) == {(n, 1): 1 for n in range(10)} | {
        (10, 7990): 7990
    }
    assert max(get_partition_sizes(result)) < 8000 / 4


def test_repeat_rows_produces_exact_counts_without_skew(spark):
    copies = [1, 2, COPIES_PER_SLICE, COPIES_PER_SLICE + 1, 100 * COPIES_PER_SLICE - 1]
    df = spark.createDataFrame(list(enumerate(copies)), "key int, copies bigint")
    repeated_df = repeat_rows(df, "copies")
    assert bag(repeated_df) == {(key,): count for key, count in enumerate(copies)}
    assert max(get_partition_sizes(repeated_df)) < sum(copies) / 4


def test_max_row_per_key_compares_left_to_right_with_nulls_lowest(spark):
    candidates = [
        (1, None, "z"),
        (1, -5, None),
        (2, 0, "ｚ"),
        (2, 0, "🏠"),
        (3, None, None),
    ]
    df = spark.createDataFrame(candidates, "key int, a int, b string")
    result = max_row_per_key(df, ["key"], ["a", "b"])
    assert sorted(rows(result)) == [(1, -5, None), (2, 0, "🏠"), (3, None, None)]


@pytest.mark.parametrize("keys", [[(1, 1), (1, 1)], [(1, None)], [(None, 1), (2, 2)]])
def test_null_and_duplicate_keys_are_rejected(spark, keys):
    with pytest.raises(InvalidKeyError):
        require_unique_key(spark.createDataFrame(keys, "a int, b int"), ["a", "b"])


def flood_fill_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: component for node, component in labels.items() if node != component}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2999, n) for n in range(2000, 2300)] + [(5000, 5000), (0, 1), (1, 0)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    result = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert sorted(rows(result)) == sorted(flood_fill_components(edges).items())
