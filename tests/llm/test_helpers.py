"""Tests for the shared hashing, tokenization and shuffle helpers."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from roomtally.llm import batches
from roomtally.llm.hashing import ngram_hashes, xxh64
from roomtally.llm.shuffles import (
    build_spanning_edges,
    split_by_ids,
    salted_left_join,
    with_other_owner_flags,
)
from roomtally.llm.words import TokenizedTexts
from tests.llm.corpus import find_connected_components, create_df, words_of
from tests.support import LARGE_DATA_CONF, bag, get_partition_sizes, rows, settings


def test_xxh64_matches_xxhash_library_across_lengths():
    data = random.Random(1).randbytes(200)
    starts = np.arange(100) % 7
    ends = np.arange(100) % 7 + np.arange(100)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], 42) for start, end in zip(starts, ends)
    ]
    assert xxh64(np.frombuffer(data, np.uint8), starts, ends, 42).tolist() == expected


@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 6))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(words, n):
    hashes = ngram_hashes(
        TokenizedTexts(pa.array([" ".join(words)])).hashes, n
    ).tolist()
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@given(st.lists(st.text("aB é\n\x0c\x1c\xa0", max_size=12), min_size=1, max_size=6))
def test_tokenization_matches_regex_on_sliced_array(texts):
    tokenized = TokenizedTexts(pa.array(["left out", *texts])[1:])
    words = [
        word.as_py().decode()[:-1]
        for word in batches.binary_array(*tokenized.single_spaced())
    ]
    assert [words[start:end] for start, end in pairwise(tokenized.bounds)] == list(
        map(words_of, texts)
    )


def test_chunks_cover_all_rows_with_bounded_size():
    texts = ["x" * size for size in (0, 10, 3_000_000, 0, *[100_000] * 20)]
    chunks = [
        texts[chunk_slice] for chunk_slice in batches.chunk_slices(pa.array(texts))
    ]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[1:])) <= batches.CHUNK_BYTES for chunk in chunks)


def test_invalid_utf8_bytes_are_replaced(spark):
    # The invalid byte sequence is synthetic test data.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert rows(
        invalid_df.select(batches.map_texts("text", lambda t: t, "string"))
    ) == [("a\ufffdb",)]


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=40))
def test_spanning_edges_link_each_node_to_component_minimum(pairs):
    edges = build_spanning_edges(
        *np.array(pairs, np.int64).reshape(-1, 2).T
    ).to_pydict()
    expected = find_connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    assert dict(zip(edges["a"], edges["b"])) == {
        a: b for a, b in expected.items() if a != b
    }


def test_owner_flags_within_and_across_partitions(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(150), rng.randrange(-3, 3)) for _ in range(300)]
    owners = defaultdict(set)
    for key, owner in pairs:
        owners[key].add(owner)
    expected = Counter((k, o, min(owners[k]) < o, len(owners[k]) > 1) for k, o in pairs)
    assert (
        bag(
            with_other_owner_flags(
                create_df(spark, "k bigint, o bigint", pairs), "k", "o"
            )
        )
        == expected
    )


def test_hot_key_does_not_skew_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=4).withColumn(
        "k", col("id") % 2 * col("id")
    )
    lookup_df = spark.range(5).select(col("id").alias("k"), lit("known").alias("fact"))
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "8"}):
        flagged_df = with_other_owner_flags(skewed_df, "k", "id").filter(
            "has_other or k > 0"
        )
        for result in (flagged_df, salted_left_join(skewed_df, lookup_df, "k", "id")):
            sizes = get_partition_sizes(result)
            assert sum(sizes) == 8000 and max(sizes) < 1400


def test_split_by_ids_preserves_rows_with_few_false_positives(spark, monkeypatch):
    docs = spark.range(5000).selectExpr(
        "nullif(id, 0) AS doc_id", "1 AS word", "2 AS bits"
    )
    ids_df = create_df(
        spark, "doc_id bigint", [(None,), *((i,) for i in range(10, 5000, 10))]
    )
    candidates, unmatched = map(rows, split_by_ids(docs, ids_df))
    assert Counter(candidates + unmatched) == bag(docs)
    assert {row[:1] for row in candidates} >= set(rows(ids_df)) and len(
        candidates
    ) < 600

    monkeypatch.setattr("roomtally.llm.shuffles.MAX_FILTER_WORDS", 8)
    assert [df.count() for df in split_by_ids(docs, ids_df)] == [5000, 0]
