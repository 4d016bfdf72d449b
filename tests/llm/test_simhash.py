"""Tests for SimHash fingerprints and near-duplicate groups, compared with brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from roomtally.llm import queries
from roomtally.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    replace_words,
    generate_text,
    create_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import bag, read_table, rows


def fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def groups(fingerprints: dict[int, int], radius: int = 2) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def test_sample_groups_match_brute_force(spark, sample_tables):
    fingerprints = {
        d["doc_id"]: fingerprint(d["text"])
        for d in read_table(sample_tables, "documents")
    }
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in groups(fingerprints).items()
    )
    assert bag(queries.simhash_groups(spark, sample_tables)) == expected


@pytest.mark.parametrize("radius, tile_rows", [(2, 1024), (2, 2), (0, 8), (5, 16)])
def test_components_match_brute_force_for_any_tile_size(spark, radius, tile_rows):
    rng = random.Random(radius)
    values = [0, 1, 2**64 - 1, 2**63 - 1, 2**63]
    while len(values) < 500:
        value = rng.choice(values) if rng.random() < 0.8 else rng.getrandbits(64)
        values.append(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    fingerprints = {to_signed_int64(value): value for value in values}
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(to_signed_int64(value),) for value in values]
    )
    edges = rows(build_fingerprint_edges(fingerprints_df, radius, tile_rows))
    assert find_connected_components(fingerprints, edges) == groups(
        fingerprints, radius
    )


def test_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 7),
        "TWO words",
        "a b c d",
        "a " * 999,
    ]
    fingerprints = {n: fingerprint(text) for n, text in enumerate(texts)}
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (3, "one"), (None, "one")])
    )
    expected = [
        (n, to_signed_int64(fingerprints[n]), group_id)
        for n, group_id in groups(fingerprints).items()
    ]
    expected += [expected[3], (None, *expected[3][1:])]
    assert bag(find_near_duplicate_groups(docs_df)) == Counter(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[0] for row in rows(deduplicated_df)) == Counter(
        [0, 3, 4, 5, 6, 7, 8, 11, 12]
    )


@pytest.mark.parametrize("broadcast_keys", [100, 0])
def test_keeps_one_row_per_group_with_duplicate_or_null_ids(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("roomtally.llm.shuffles.MAX_BROADCAST_KEYS", broadcast_keys)
    a, b, c, d = (generate_text(seed, 40) for seed in "abcd")
    expected = [
        (1, a, "de", None),
        (2, b, "en", None),
        (None, c, "en", None),
        (None, d, "en", None),
    ]
    duplicates = [
        (1, a, "de"),
        (1, a, "en"),
        (2, a, "en"),
        (None, a, "en"),
        (None, c, "en"),
    ]
    assert bag(
        drop_near_duplicates(documents(spark, duplicates + expected))
    ) == Counter(expected)


def test_empty_input(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []
