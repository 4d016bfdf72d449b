"""Verify MinHash LSH candidates by their exact Jaccard similarity.

A bucket is usually a single cluster of near-duplicates, so its members are first compared with one
pivot only. Members that match the pivot are connected and need no pairwise comparison. Unmatched
members (``is_stray``) may still match any other member, and are compared in tiles after pruning
sets that share too few shingles to reach the threshold. They are first compared with their own and
adjacent tiles, which resolves most of a cluster in linear time. Any that remain unmatched are then
compared with the whole bucket. Bucket size is not capped, and no task holds more than two tiles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from roomtally.llm.shuffles import (
    EDGES_SCHEMA,
    settle,
    build_spanning_edges,
    split_by_ids,
    salted_left_join,
    with_other_owner_flags,
)
from roomtally.operators.components import connected_components
from roomtally.operators.skew import with_group_aggregates

_COPIES = "unit bigint, doc_id bigint"


def _prefilter_sets(sets: DataFrame, unit_ids: DataFrame) -> DataFrame:
    """Keep the sets whose ``unit`` may be in the materialized ``unit_ids``, without a shuffle."""
    keyed = sets.select(col("unit").alias("doc_id"), "size", "shingles")
    return split_by_ids(keyed, unit_ids.toDF("doc_id"))[0].withColumnRenamed(
        "doc_id", "unit"
    )


def _compare_with_pivots(
    sets: DataFrame, similarity: float, *order_cols: str
) -> DataFrame:
    """Compare each ``unit`` with the ``pivot`` of its ``buckets``; ``is_stray`` marks a non-match.

    A bucket's pivot is chosen from the members that sort first by ``order_cols``.
    """
    # The set that collides in the most bands is likely to be near the center of its cluster.
    pivot_rank = struct(*order_cols, -size("bands"), "size", "unit").alias("merit")
    members = with_group_aggregates(
        sets.select("unit", "size", pivot_rank, explode("bands").alias("band")),
        "band",
        "unit",
        F.min("merit")["unit"].alias("pivot"),
        F.min("size").alias("least_size"),
        count("*").alias("members"),
    )
    unresolved_bucket = when(col("members") > 2, struct("band", "least_size"))
    pairs = members.where(col("unit") != col("pivot")).groupBy("unit", "pivot")
    pairs = settle(
        pairs.agg(collect_list(unresolved_bucket).alias("buckets")), "pivot-pairs"
    )
    unit_sets, pivots = (
        _prefilter_sets(sets, pairs.select(side)) for side in ("unit", "pivot")
    )
    pivots = pivots.select(
        col("unit").alias("pivot"), col("shingles").alias("pivot_shingles")
    )
    pairs = salted_left_join(pairs, pivots, "pivot", "unit").join(unit_sets, "unit")
    overlap = size(array_intersect("shingles", "pivot_shingles"))
    is_unmatched = (
        overlap / (col("size") + size("pivot_shingles") - overlap) < similarity
    )
    return pairs.select("unit", "pivot", "buckets", is_unmatched.alias("is_stray"))


def _iter_similar_pairs(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[np.ndarray]:
    """Yield the units and owners of similar sets for each tile pair, with one row per side."""

    def build_incidence_matrix(tile: pa.StructArray, shingles: pd.Index) -> np.ndarray:
        shingle_lists = tile.field("shared")
        matrix = np.zeros((len(tile), len(shingles) + 1), np.float32)
        columns = shingles.get_indexer(shingle_lists.flatten().to_numpy())
        matrix[pc.list_parent_indices(shingle_lists).to_numpy(), columns] = 1
        return matrix[:, :-1]

    for batch in batches:
        for unmatched_tile, member_tile in zip(batch["strays"], batch["members"]):
            a, b = unmatched_tile.values, member_tile.values
            shingles_a, shingles_b = (
                pd.Index(t.field("shared").flatten().unique()) for t in (a, b)
            )
            common = shingles_a.intersection(shingles_b)
            overlap = (
                build_incidence_matrix(a, common) @ build_incidence_matrix(b, common).T
            ).astype(np.int64)
            union = (
                np.add.outer(a.field("size").to_numpy(), b.field("size").to_numpy())
                - overlap
            )
            idx_a, idx_b = np.nonzero(overlap / union >= similarity)
            yield np.array(
                [
                    [a.field(name).to_numpy()[idx_a], b.field(name).to_numpy()[idx_b]]
                    for name in ("unit", "owner")
                ]
            )


def _iter_similarity_edges(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for _, owners in _iter_similar_pairs(batches, similarity):
        yield build_spanning_edges(*owners)


def _iter_later_duplicates(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for units, owners in _iter_similar_pairs(batches, similarity):
        is_later = owners > owners[::-1]
        later_units, indices = np.unique(units[is_later], return_index=True)
        yield pa.record_batch(
            {"unit": later_units, "doc_id": owners[is_later][indices]}
        )


def _pack_into_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Pack each bucket's matched and unmatched ``members`` into at most ``tiles`` tiles each.

    Buckets with no unmatched members are dropped.
    """
    num_shingles = size("shared")
    is_unmatched = col("is_stray")
    buckets = with_group_aggregates(
        members,
        "band",
        "unit",
        ceil(F.sum(num_shingles) / tile_shingles).alias("tiles"),
        ceil(F.sum(when(is_unmatched, num_shingles)) / tile_shingles).alias(
            "stray_tiles"
        ),
    )
    tile = pmod("unit", when(is_unmatched, col("stray_tiles")).otherwise(col("tiles")))
    tiles = (
        buckets.where(col("stray_tiles") > 0)
        .groupBy("band", "tiles", "is_stray", tile.alias("tile"))
        .agg(collect_list(struct("unit", "owner", "size", "shared")).alias("members"))
    )
    return settle(tiles, "bucket-tiles")


def _build_candidate_tiles(
    sets: DataFrame,
    members: DataFrame,
    owner_col: str,
    similarity: float,
    tile_shingles: int,
) -> DataFrame:
    """Build tiles of the members that could match a set with a different ``owner_col`` value."""
    member_sets = sets.join(members, "unit", "left_semi").sortWithinPartitions("unit")
    shingles = member_sets.select(
        *sorted({"unit", "size", owner_col}), explode("shingles").alias("shingle")
    )
    shared = with_other_owner_flags(shingles, "shingle", owner_col).where("has_other")
    shared = shared.groupBy("unit", "size", col(owner_col).alias("owner"))
    shared = shared.agg(collect_list("shingle").alias("shared"))
    # Jaccard upper bound: the best match has all of the set's shared shingles and the fewest others.
    max_overlap = size("shared")
    min_union = col("size") + greatest(col("least_size") - max_overlap, lit(0))
    candidates = (
        members.join(shared, "unit").select("*", inline("buckets")).drop("buckets")
    )
    candidates = candidates.where(max_overlap / min_union >= similarity)
    return _pack_into_tiles(candidates, tile_shingles)


def _tile_pairs(tiles: DataFrame, first: Column, last: Column) -> DataFrame:
    """Pair each tile of unmatched members with tiles ``first`` to ``last`` of the same bucket."""
    unmatched_tiles = tiles.where("is_stray").select(
        "band",
        col("members").alias("strays"),
        col("tile").alias("own_tile"),
        explode(sequence(first, last)).alias("tile"),
    )
    tile_pairs = unmatched_tiles.join(tiles, ["band", "tile"]).where(
        ~col("is_stray") | (col("own_tile") <= col("tile"))
    )
    return tile_pairs.select("strays", "members")


def _adjacent_tile_pairs(tiles: DataFrame) -> DataFrame:
    tile, last = col("tile"), col("tiles") - 1
    return _tile_pairs(tiles, greatest(tile - 1, lit(0)), least(tile + 1, last))


def _all_tile_pairs(tiles: DataFrame) -> DataFrame:
    return _tile_pairs(tiles, lit(0), col("tiles") - 1)


def _select_large_bucket_members(tiles: DataFrame) -> DataFrame:
    """Return the members of buckets that have non-adjacent tiles."""
    return tiles.where(col("tiles") > 2).select("band", "is_stray", inline("members"))


def _assign_component_owners(members: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``owner`` to the component id; mark members outside a bucket's largest as unmatched."""
    members = members.join(components.withColumnRenamed("node", "unit"), "unit", "left")
    members = settle(
        members.withColumn("owner", coalesce("component", "unit")), "bucket-members"
    )
    sizes = members.groupBy("band", "owner").count()
    largest = sizes.groupBy("band").agg(
        F.max(struct("count", "owner"))["owner"].alias("largest")
    )
    members = salted_left_join(members, largest, "band", "unit")
    is_unmatched = col("owner") != col("largest")
    return settle(members.withColumn("is_stray", is_unmatched), "bucket-members")


def _mark_duplicates_resolved(members: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Clear ``is_stray`` for known ``duplicates``, keeping them as candidates for other members."""
    members = members.join(
        duplicates.select("unit", lit(True).alias("is_copy")), "unit", "left"
    )
    is_unmatched = col("is_stray") & col("is_copy").isNull()
    return settle(
        members.withColumn("is_stray", is_unmatched).drop("is_copy"), "bucket-members"
    )


def build_similarity_edges(
    sets: DataFrame, similarity: float, tile_shingles: int = 1 << 13
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting all sets that share a band and reach ``similarity``.

    Each set has a unique integer ``unit``, distinct ``shingles``, their ``size`` and its ``bands``.
    """
    pivot_pairs = settle(_compare_with_pivots(sets, similarity), "pivot-matches")
    edges = pivot_pairs.where(~col("is_stray")).select("unit", "pivot").toDF("a", "b")
    unresolved = pivot_pairs.where(size("buckets") > 0).drop("pivot")
    if unresolved.where("is_stray").isEmpty():
        return edges
    tiles = _build_candidate_tiles(sets, unresolved, "unit", similarity, tile_shingles)
    find_edges = partial(_iter_similarity_edges, similarity=similarity)
    edges = edges.union(
        settle(
            _adjacent_tile_pairs(tiles).mapInArrow(find_edges, EDGES_SCHEMA), "links"
        )
    ).distinct()
    members = _select_large_bucket_members(tiles)
    if members.isEmpty():
        return edges

    # The remaining edges connect whole components, so already connected sets add no edges.
    components = connected_components(edges, "a", "b")
    tiles = _pack_into_tiles(
        _assign_component_owners(members, components), tile_shingles
    )
    component_edges = settle(
        _all_tile_pairs(tiles).mapInArrow(find_edges, EDGES_SCHEMA).distinct(), "links"
    )
    return components.toDF("a", "b").union(component_edges)


def find_similar_to_earlier(
    sets: DataFrame, similarity: float, tile_shingles: int = 1 << 13
) -> DataFrame:
    """Return the ``unit`` and ``doc_id`` of each set similar to one with a smaller ``doc_id``.

    ``sets`` is as for :func:`build_similarity_edges`, but transitive matches do not count here.
    """
    owners = sets.select("unit", "doc_id")
    pivot_pairs = _compare_with_pivots(sets, similarity, "doc_id").join(owners, "unit")
    pivot_pairs = settle(pivot_pairs, "pivot-matches")
    pivot_pairs = salted_left_join(
        pivot_pairs, owners.toDF("pivot", "earliest"), "pivot", "unit"
    )
    is_later = col("doc_id") > col("earliest")
    duplicates = (
        pivot_pairs.where(is_later & ~col("is_stray"))
        .select("unit", "doc_id")
        .distinct()
    )
    duplicates = settle(duplicates, "copies")

    members = pivot_pairs.select("unit", "buckets", is_later.alias("is_stray"))
    members = _mark_duplicates_resolved(members.where(size("buckets") > 0), duplicates)
    if members.where("is_stray").isEmpty():
        return duplicates
    tiles = _build_candidate_tiles(sets, members, "doc_id", similarity, tile_shingles)
    find_duplicates = partial(_iter_later_duplicates, similarity=similarity)
    duplicates = duplicates.union(
        _adjacent_tile_pairs(tiles).mapInArrow(find_duplicates, _COPIES)
    ).distinct()
    members = _select_large_bucket_members(tiles)
    if members.isEmpty():
        return duplicates

    duplicates = settle(duplicates, "copies")
    tiles = _pack_into_tiles(
        _mark_duplicates_resolved(members, duplicates), tile_shingles
    )
    return duplicates.union(
        _all_tile_pairs(tiles).mapInArrow(find_duplicates, _COPIES)
    ).distinct()
