"""Shuffle and join helpers that keep partitions balanced under heavy key skew."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from roomtally.operators.skew import SALT_BUCKETS
from roomtally.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COMPARISON_BATCH_ROWS = 1 << 20
# Bloom filter sizing: maximum 64-bit words, then the target and maximum useful ids per word.
MAX_FILTER_WORDS = 1 << 21
_IDS_PER_WORD, _MOST_IDS_PER_WORD = 4, 32
# Maximum number of rows of integer keys to broadcast directly.
MAX_BROADCAST_KEYS = 1 << 19


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to a working table and let Spark clean up its shuffle files.

    If cleanup were left to the garbage collector, shuffle files from every step of a job would
    accumulate on disk.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Left-join ``lookup_df`` on ``key`` and add per-key ``aggregates``.

    ``lookup_df`` must have at most one row per non-null key. Rows of ``df`` are salted by a hash of
    ``salt_by``, and each lookup row is replicated only to the salts that its key uses.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(SALT_BUCKETS)))
    salts_by_key = salted.groupBy(key).agg(
        collect_set("_salt").alias("_salt"), *aggregates
    )
    salted_lookup = salts_by_key.join(lookup_df, key, "left").withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(salted_lookup, [key, "_salt"]).drop("_salt")


def split_by_ids(docs: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches by ``doc_id``.

    Uses a bounded-size Bloom filter over the materialized table ``lookup_df``, so only the possible
    matches need to be shuffled for a join with it. If there are too many ids for the filter, all
    rows are returned as possible matches.
    """
    num_ids = lookup_df.count()
    if num_ids > _MOST_IDS_PER_WORD * MAX_FILTER_WORDS:
        return docs, docs.limit(0)
    num_words = min(num_ids // _IDS_PER_WORD + 1, MAX_FILTER_WORDS)

    def hash_to_word_and_mask(df: DataFrame) -> tuple[Column, Column]:
        word_hash, *bit_hashes = (
            xxhash64(lit(seed), df["doc_id"].cast("bigint")) for seed in range(4)
        )
        one = lit(1).cast("bigint")
        bits = [
            call_function("shiftleft", one, pmod(h, 64).cast("int")) for h in bit_hashes
        ]
        return pmod(word_hash, num_words), reduce(lambda a, b: a.bitwiseOR(b), bits)

    word_index, mask = hash_to_word_and_mask(lookup_df)
    bloom_df = lookup_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    word_index, mask = hash_to_word_and_mask(docs)
    might_contain = (bloom_df.word == word_index) & (
        bloom_df.bits.bitwiseAND(mask) == mask
    )
    bloom_df = broadcast(bloom_df)
    return docs.join(bloom_df, might_contain, "left_semi"), docs.join(
        bloom_df, might_contain, "left_anti"
    )


def split_by_keys(
    docs: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows with and without an exact match in the materialized ``lookup_df``.

    ``keys`` must be integer columns and include ``doc_id``; the comparison is null-safe. A small
    table is broadcast. For a larger one, only rows that pass the Bloom filter in
    :func:`split_by_ids` are shuffled.
    """
    keys_df = lookup_df.select(*(col(key).alias(f"_wanted_{key}") for key in keys))
    join_condition = [col(key).eqNullSafe(keys_df[f"_wanted_{key}"]) for key in keys]
    if lookup_df.count() <= MAX_BROADCAST_KEYS:
        keys_df = broadcast(keys_df)
        return docs.join(keys_df, join_condition, "left_semi"), docs.join(
            keys_df, join_condition, "left_anti"
        )
    candidates, unmatched = split_by_ids(docs, lookup_df)
    false_positives = candidates.join(keys_df, join_condition, "left_anti")
    return candidates.join(keys_df, join_condition, "left_semi"), unmatched.union(
        false_positives
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _COMPARISON_BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def with_other_owner_flags(df: DataFrame, key: str, owner: str) -> DataFrame:
    """Flag rows whose ``key`` has another owner (``has_other``) or a smaller one (``has_earlier``).

    ``key`` and ``owner`` must be non-null 64-bit integer columns. Most keys occur once, so an
    aggregate followed by a join would shuffle everything twice. Instead, each task first computes
    the flags locally, about a million rows at a time. Only rows with a key's smallest local owner
    need to be compared across tasks; the rest already have their final flags and are salted to
    avoid skew.

    Each partition must be materialized or sorted, so that a retried task partitions its rows
    deterministically.
    """

    def add_local_flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            key_ids, unique_keys = pd.factorize(table[key].to_numpy())
            owners = table[owner].to_numpy()
            min_owners = np.full(len(unique_keys), owners.max())
            np.minimum.at(min_owners, key_ids, owners)
            has_earlier = owners > min_owners[key_ids]
            has_other = np.bincount(key_ids, has_earlier)[key_ids] > 0
            table = table.append_column("has_earlier", pa.array(has_earlier))
            yield from table.append_column(
                "has_other", pa.array(has_other)
            ).to_batches()

    flags = {"has_earlier": lit(False), "has_other": lit(False)}
    flagged = df.mapInArrow(add_local_flags, df.withColumns(flags).schema.toNullable())
    key_window = Window.partitionBy(key, "_spread")
    min_owner = F.min(owner).over(key_window)
    max_owner = F.max(owner).over(key_window)
    flags = {
        "has_earlier": col("has_earlier") | (min_owner < col(owner)),
        "has_other": bool_or("has_other").over(key_window) | (min_owner < max_owner),
    }
    salted = flagged.withColumn("_spread", when(col("has_earlier"), col(owner)))
    return salted.withColumns(flags).drop("_spread")


EDGES_SCHEMA = "a bigint, b bigint"


def build_spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a spanning forest, with one ``EDGES_SCHEMA`` row per non-root node.

    The connected components are unchanged, so a task can emit these edges instead of every pair it
    found in a group of near duplicates.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[root] != nodes
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[root[is_non_root]]})
