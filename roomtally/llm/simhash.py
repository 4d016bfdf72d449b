"""Near-duplicate detection with SimHash (Charikar, 2002) and exact, tiled comparison.

If two fingerprints are within Hamming distance ``radius``, their popcounts also differ by at most
``radius``. Distinct fingerprints are therefore grouped into tiles of equal popcount, tile pairs
whose popcounts differ by more are pruned, and NumPy compares the remaining pairs using XOR and
popcount.

A single popcount over all 64 bits would leave a quarter of all pairs to compare. The bound also
holds when the bits are split into lanes and the per-lane differences are summed, so larger corpora
use more lanes. This limits each fingerprint to a few tiles of comparisons, with no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from roomtally.llm.batches import map_texts, sizes_to_offsets, ranges
from roomtally.llm.hashing import xxh64
from roomtally.llm.shuffles import (
    EDGES_SCHEMA,
    settle,
    build_spanning_edges,
    split_by_keys,
    salted_left_join,
)
from roomtally.llm.words import TokenizedTexts
from roomtally.operators.components import connected_components
from roomtally.operators.skew import with_group_aggregates

SEED = 42
# More lanes prune more pairs, but replicate each tile to more neighbouring popcount keys.
_MAX_LANES = 16
_MAX_NEIGHBOURS = 300
# The text hash distinguishes rows that share an id.
_ROW_KEY_COLUMNS = ("doc_id", "digest")


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each consecutive group of ``counts`` hashes."""
    offsets = sizes_to_offsets(counts)
    # Sum eight one-byte counters as a single integer, in chunks small enough to avoid overflow.
    splits = np.union1d(offsets, np.arange(0, len(hashes), 255))
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    prefix_sums = np.zeros((len(splits), 64), np.int64)
    np.cumsum(
        np.add.reduceat(bits, splits[:-1]).view(np.uint8),
        0,
        np.int64,
        out=prefix_sums[1:],
    )
    bit_counts = np.diff(prefix_sums[np.searchsorted(splits, offsets)], axis=0)
    return np.packbits(2 * bit_counts > counts[:, None]).view(np.int64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(texts)
    data, offsets = words.single_spaced()
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    start_words = ranges(words.bounds[:-1], counts)
    end_offsets = offsets[start_words + np.repeat(widths, counts)] - 1
    return pa.array(
        _majority_bits(xxh64(data, offsets[start_words], end_offsets, SEED), counts)
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text.

    A bit is set if it is set in the XXH64 of more than half of the shingles, including duplicates.
    A shingle is ``shingle_words`` words, ASCII-lowercased and joined by single spaces. A shorter
    text forms one shingle. Null texts and texts with no words have fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def _reachable_key_offsets(num_lanes: int, radius: int, base: int) -> set[int]:
    """Return the possible changes to a popcount key when at most ``radius`` bits flip.

    The key has one digit in ``base`` per lane, holding that lane's popcount.
    """
    if not num_lanes:
        return {0}
    return {
        delta + base * higher_offset
        for delta in range(-radius, radius + 1)
        for higher_offset in _reachable_key_offsets(
            num_lanes - 1, radius - abs(delta), base
        )
    }


def _build_popcount_key(
    num_fingerprints: int, radius: int, tile_rows: int
) -> tuple[Column, list[int]]:
    """Return a key encoding per-lane popcounts and the non-negative offsets to its neighbours."""

    def key_base(num_lanes: int) -> int:
        return math.ceil(64 / num_lanes) + radius + 1

    def exceeds_tile_size(num_lanes: int) -> bool:
        return (
            num_fingerprints * (math.pi * 64 / num_lanes) ** (-num_lanes / 2)
            > tile_rows
        )

    def neighbour_offsets(num_lanes: int) -> list[int]:
        return sorted(
            offset
            for offset in _reachable_key_offsets(num_lanes, radius, key_base(num_lanes))
            if offset >= 0
        )

    num_lanes = 1
    while (
        exceeds_tile_size(num_lanes)
        and num_lanes < _MAX_LANES
        and len(neighbour_offsets(num_lanes + 1)) < _MAX_NEIGHBOURS
    ):
        num_lanes += 1
    key = lit(0).cast("bigint")
    for low, high in pairwise(64 * lane // num_lanes for lane in range(num_lanes + 1)):
        lane = shiftrightunsigned(shiftleft("fingerprint", 64 - high), 64 - high + low)
        key = key * key_base(num_lanes) + bit_count(lane)
    return key, neighbour_offsets(num_lanes)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_batches = []
        for left_tile, right_tile in zip(batch["rows"], batch["other_rows"]):
            a = left_tile.values.to_numpy()
            b = right_tile.values.to_numpy()
            matches = np.flatnonzero(
                np.bitwise_count((a[:, None] ^ b).view(np.uint64)) <= radius
            )
            if len(matches):
                edge_batches.append(
                    build_spanning_edges(a[matches // len(b)], b[matches % len(b)])
                )
        if edge_batches:
            edges = pa.Table.from_batches(edge_batches)
            yield build_spanning_edges(edges["a"].to_numpy(), edges["b"].to_numpy())


def build_fingerprint_edges(
    df: DataFrame, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all ``fingerprint`` values within ``radius`` bits."""
    distinct_df = settle(df.select("fingerprint").distinct(), "distinct-fingerprints")
    popcount_key, key_offsets = _build_popcount_key(
        distinct_df.count(), radius, tile_rows
    )
    num_tiles = ceil(count("*") / tile_rows).alias("parts")
    keyed_df = distinct_df.withColumn("population", popcount_key)
    tiles = settle(
        with_group_aggregates(keyed_df, "population", "fingerprint", num_tiles)
        .groupBy("population", pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(collect_list("fingerprint").alias("rows")),
        "tiles",
    )
    other_tiles = tiles.toDF("other_population", "other_part", "other_rows")
    tile_pairs = (
        tiles.select("population", "part", explode(lit(key_offsets)).alias("step"))
        .withColumn("other_population", col("population") + col("step"))
        .join(other_tiles.drop("other_rows"), "other_population")
        .filter((col("step") > 0) | (col("part") <= col("other_part")))
        .join(tiles, ["population", "part"])
        .join(other_tiles, ["other_population", "other_part"])
    )
    compare = partial(_compare_tiles, radius=radius)
    return settle(
        tile_pairs.select("rows", "other_rows").mapInArrow(compare, EDGES_SCHEMA),
        "links",
    )


def _assign_components(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Add a ``component`` column with the connected component of each row's ``fingerprint``."""
    fingerprints = settle(fingerprints, "fingerprints")
    components = connected_components(
        build_fingerprint_edges(fingerprints, radius, tile_rows), "a", "b"
    )
    components = components.withColumnRenamed("node", "fingerprint")
    joined_df = salted_left_join(fingerprints, components, "fingerprint", "doc_id")
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Documents are grouped transitively when their fingerprints differ in at most ``radius`` bits.
    Null and empty texts share fingerprint 0. Duplicate rows are preserved. A row with a null id can
    connect other rows but never supplies the group id. Other columns are ignored.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    clustered_df = _assign_components(
        docs.select("doc_id", fingerprint), radius, tile_rows
    )
    min_doc_id = F.min("doc_id").alias("component_id")
    labelled_df = with_group_aggregates(clustered_df, "component", "doc_id", min_doc_id)
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def _find_duplicate_rows(clustered_df: DataFrame) -> DataFrame:
    """Return row keys to drop, plus keys that rank first in their group but occur more than once.

    The latter are flagged with ``is_first``.
    """
    sort_key = struct(isnull("doc_id"), *_ROW_KEY_COLUMNS)
    min_sort_key = F.min(sort_key).alias("first")
    group_size = count("*").alias("members")
    stats_df = with_group_aggregates(
        clustered_df, "component", "doc_id", min_sort_key, group_size
    )
    is_first = (sort_key == col("first")).alias("is_first")
    key_counts = (
        stats_df.filter(col("members") > 1).groupBy(*_ROW_KEY_COLUMNS, is_first).count()
    )
    return key_counts.filter(~col("is_first") | (col("count") > 1))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, then by the
    remaining values. Rows that share an id but belong to different groups are independent.
    """
    digest = xxhash64("text").alias("digest")
    fingerprints = docs.select(
        "doc_id", digest, simhash("text", shingle_words).alias("fingerprint")
    )
    duplicate_keys = settle(
        _find_duplicate_rows(_assign_components(fingerprints, radius, tile_rows)),
        "copies",
    )
    keyed_df = docs.select("doc_id", digest, struct("*").alias("document"))
    deduped_df = split_by_keys(keyed_df, duplicate_keys, _ROW_KEY_COLUMNS)[1].select(
        "document"
    )
    if not (tied_keys := duplicate_keys.filter("is_first")).isEmpty():
        tied_df, _ = split_by_keys(keyed_df, tied_keys, _ROW_KEY_COLUMNS)
        min_document = min_by("document", col("document").cast("string")).alias(
            "document"
        )
        deduped_df = deduped_df.union(
            tied_df.groupBy(*_ROW_KEY_COLUMNS).agg(min_document).select("document")
        )
    return deduped_df.select("document.*")
