"""Approximate nearest neighbour search by inner product over learned partitions.

Each row is stored in its most probable partition. A query probes its top ``visits`` partitions and
is scored exactly against all their rows. The probe count is calibrated by running a brute-force
search for a sample of queries and choosing the fewest probes that reach the target recall on them.
Rows and queries are joined in tiles of bounded size, so partitions can be arbitrarily large.

The partition count grows with the row count, which keeps the cost per probe roughly constant. When
more partitions are needed than the training sample supports, each one is subdivided in a task
using a sample of its own rows.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    asc,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from roomtally.llm.batches import broadcast_model, list_array
from roomtally.llm.partition_router import NestedRouter, PartitionRouter, Router
from roomtally.llm.shuffles import settle
from roomtally.operators.ranking import top_n_per_group

log = logging.getLogger(__name__)

_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double, part int"
_MAX_SCORES_PER_BATCH = 1 << 20
# Queries are replicated to every tile they probe, so tiles are as large as easily fits in a task.
_TILE_COMPONENTS = 1 << 21
# Below this partition size, shuffling a query costs more than scoring it, so only small indexes
# use smaller partitions.
PART_ROWS, _FEWEST_PARTS = 2048, 16
_SAMPLES_PER_PARTITION = 32


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    # The NaN check returns null if a component is null, so those rows are filtered out too.
    is_finite = ~array_contains("embedding", math.nan) & (
        greatest(-min_value, max_value) < math.inf
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return vectors.where(is_valid).select(col("vec_id").cast("bigint"), "embedding")


def _unpack_vectors(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    return rows.field("vec_id").to_numpy(), _to_matrix(rows.field("embedding"))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _seeded_uniform(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "vec_id"), 11) / 2.0**53


def _sample_vectors(
    vectors: DataFrame, total_rows: int, sample_size: int, seed: int
) -> pa.StructArray:
    """Sample up to ``sample_size`` rows in seeded order, and at least one if the input has any."""
    sample_key = _seeded_uniform(seed)
    for candidates_df in (
        vectors.where(sample_key * total_rows <= 2 * sample_size),
        vectors,
    ):
        if len(
            sample := candidates_df.orderBy(sample_key, "embedding")
            .limit(sample_size)
            .toArrow()
        ):
            break
    return pa.StructArray.from_arrays(
        [c.combine_chunks() for c in sample], sample.column_names
    )


def _top_k_in_tile(
    queries: pa.StructArray, rows: pa.StructArray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` rows, excluding self-matches, as ``_SCORED_SCHEMA`` batches."""
    (query_ids, query_matrix), (ids, index_matrix) = _unpack_vectors(
        queries
    ), _unpack_vectors(rows)
    # Among duplicate vectors, only those with the smallest ids can reach the top k.
    vectors_pdf = pd.DataFrame(
        {"vector": list(map(bytes, index_matrix)), "id": ids}
    ).drop_duplicates()
    keep_idx = (
        vectors_pdf.sort_values("id").groupby("vector").head(k + 1).index.to_numpy()
    )
    ids, index_matrix, partition_ids = (
        ids[keep_idx],
        index_matrix[keep_idx].T.copy(),
        rows.field("part").to_numpy()[keep_idx],
    )
    rounding_tolerance = (
        4 * np.finfo(float).eps * len(index_matrix) * np.abs(index_matrix).max(axis=1)
    )
    kth = max(0, len(ids) - k)
    block_size = max(1, _MAX_SCORES_PER_BATCH // len(ids))
    for start in range(0, len(query_matrix), block_size):
        block, block_ids = (
            query_matrix[start : start + block_size],
            query_ids[start : start + block_size],
        )
        is_not_self = block_ids[:, None] != ids
        approx_scores = np.where(is_not_self, block @ index_matrix, -np.inf)
        threshold = (
            np.partition(approx_scores, kth)[:, kth]
            - np.abs(block) @ rounding_tolerance
        )
        query_idx, row_idx = np.divmod(
            np.flatnonzero(is_not_self & (approx_scores >= threshold[:, None])),
            len(ids),
        )
        # Matmul rounding depends on position. Sum in a fixed order so equal vectors score equally.
        scores = sum(
            query_dim[query_idx] * index_dim[row_idx]
            for query_dim, index_dim in zip(block.T, index_matrix)
        )
        order = np.lexsort([ids[row_idx], -scores, query_idx])
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        columns = [
            block_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            scores[top_k],
            partition_ids[row_idx[top_k]],
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score", "part"])


def _top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        scored_df, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )


def _route_to_partitions(vectors: DataFrame, router: Router, visits: int) -> DataFrame:
    """Explode each vector into one row per ``part`` for its ``visits`` most probable partitions."""
    broadcast_router = broadcast_model(vectors.sparkSession, router)

    @arrow_udf("array<int>")
    def predict_partitions(batch: pa.Array) -> pa.Array:
        ranked = broadcast_router.value.rank(_to_matrix(batch), visits)
        return list_array(ranked.ravel(), np.full(len(batch), ranked.shape[1]))

    return vectors.withColumn("part", explode_outer(predict_partitions("embedding")))


def _count_partition_rows(routed_df: DataFrame, num_partitions: int) -> list[int]:
    row_counts = dict(routed_df.groupBy("part").count().collect())
    return [row_counts.get(partition_id, 0) for partition_id in range(num_partitions)]


def _lookup_by_partition(values: Iterable[int]) -> Column:
    """Index into ``values`` by each row's ``part``, passing the values as a single literal."""
    return get(
        split(lit(",".join(map(str, values))), ",").cast("array<bigint>"), "part"
    )


def _build_tiles(
    routed_df: DataFrame, num_partitions: int, tile_rows: int
) -> tuple[DataFrame, Column]:
    """Split each partition into tiles of about ``tile_rows`` rows.

    Returns the tiles and a column expression for the number of tiles in a row's partition.
    """
    num_tiles = _lookup_by_partition(
        max(1, math.ceil(size / tile_rows))
        for size in _count_partition_rows(routed_df, num_partitions)
    )
    tile = pmod(xxhash64("vec_id"), num_tiles).alias("tile")
    rows = collect_list(struct("vec_id", "embedding", "part")).alias("rows")
    return routed_df.groupBy("part", tile).agg(rows), num_tiles


def _fit_router(sample: np.ndarray, max_partitions: int) -> PartitionRouter:
    """Fit a router with up to ``max_partitions``, limited by the sample's distinct vector count."""
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    return PartitionRouter.fit(
        sample, max(1, min(max_partitions, len(sample) // _SAMPLES_PER_PARTITION))
    )


def _fit_nested_router(
    routed_df: DataFrame,
    outer_router: PartitionRouter,
    sample_rows: int,
    part_rows: int,
    seed: int,
) -> NestedRouter:
    """Fit an inner router per partition, each in a task given about ``sample_rows`` of its rows."""
    partition_sizes = _count_partition_rows(routed_df, outer_router.parts)

    def fit_partition(group: pa.Table) -> pa.Table:
        sample = _to_matrix(
            group.sort_by("draw")["embedding"][:sample_rows].combine_chunks()
        )
        router = _fit_router(
            sample, partition_sizes[group["part"][0].as_py()] // part_rows
        )
        return pa.table(
            {"part": group["part"][:1], "weights": [router.weights.ravel()]}
        )

    keyed_df = routed_df.withColumn("draw", _seeded_uniform(seed))
    grouped_samples = keyed_df.where(
        col("draw") * _lookup_by_partition(partition_sizes) <= sample_rows
    ).groupBy("part")
    weights_table = grouped_samples.applyInArrow(
        fit_partition, "part int, weights array<double>"
    ).toArrow()
    num_inputs = len(outer_router.weights)
    inner_routers = [PartitionRouter(np.zeros((num_inputs, 1)))] * outer_router.parts
    for partition_id, weights in zip(
        weights_table["part"].to_pylist(), weights_table["weights"]
    ):
        inner_routers[partition_id] = PartitionRouter(
            weights.values.to_numpy().reshape(num_inputs, -1)
        )
    return NestedRouter(outer_router, inner_routers)


@dataclass(frozen=True)
class VectorIndex:
    """An index of valid ``rows``, each tagged with the ``part`` that ``router`` assigned it."""

    rows: DataFrame
    router: Router

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 8192,
        seed: int = 0,
        part_rows: int = PART_ROWS,
    ) -> "VectorIndex | None":
        """Index valid rows in partitions of about ``part_rows``, or return None if none are valid.

        Each classifier is fitted on at most ``sample_rows`` rows, with at least 32 per partition.
        Partitions that still hold twice ``part_rows`` or more get a second routing level. The
        broadcast router therefore holds weight vectors for at most ``(sample_rows / 32) ** 2``
        inner partitions.
        """
        valid_df = _filter_valid_vectors(vectors)
        dimension_counts_df = valid_df.groupBy(
            F.size("embedding").alias("length")
        ).count()
        if (
            most_common := dimension_counts_df.orderBy(desc("count"), "length").first()
        ) is None:
            return None
        dimensions, total_rows = most_common
        valid_df = valid_df.where(F.size("embedding") == dimensions)
        _, sample = _unpack_vectors(
            _sample_vectors(valid_df, total_rows, sample_rows, seed)
        )
        router = _fit_router(sample, max(_FEWEST_PARTS, total_rows // part_rows))
        deduplicated_df = valid_df.groupBy("vec_id").agg(
            F.max("embedding").alias("embedding")
        )
        routed_df = settle(
            _route_to_partitions(deduplicated_df, router, 1), "vector-index"
        )
        if total_rows < 2 * part_rows * router.parts:
            return cls(routed_df, router)
        nested_router = _fit_nested_router(
            routed_df, router, sample_rows, part_rows, seed
        )
        return cls(
            settle(
                _route_to_partitions(routed_df.drop("part"), nested_router, 1),
                "vector-index",
            ),
            nested_router,
        )

    def _comparable(self, queries: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(queries).where(
            F.size("embedding") == self.router.dimensions
        )
        return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))

    def recall_by_visits(
        self, queries: DataFrame, k: int, trials: int = 256
    ) -> np.ndarray:
        """Measure recall at 1, 2, ... probes against brute force, on up to ``trials`` queries."""
        queries = self._comparable(queries)
        if not (num_queries := queries.count()):
            return np.ones(self.router.parts)
        sampled_queries = _sample_vectors(queries, num_queries, trials, seed=1)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _top_k_in_tile(sampled_queries, batch.to_struct_array(), k)

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(score_batches, _SCORED_SCHEMA), k
        ).collect()
        if not ground_truth:
            return np.ones(self.router.parts)
        query_ids, query_matrix = _unpack_vectors(sampled_queries)
        partition_ranks = dict(
            zip(
                query_ids, np.argsort(self.router.rank(query_matrix, self.router.parts))
            )
        )
        probe_ranks = [
            partition_ranks[neighbour.query_id][neighbour.part]
            for neighbour in ground_truth
        ]
        return np.bincount(probe_ranks, minlength=self.router.parts).cumsum() / len(
            probe_ranks
        )

    def search(
        self, queries: DataFrame, k: int, visits: int, tile_rows: int | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` rows from its ``visits`` most probable partitions."""
        num_partitions = self.router.parts
        tile_rows = tile_rows or math.ceil(_TILE_COMPONENTS / self.router.dimensions)
        index_tiles_df, num_tiles = _build_tiles(self.rows, num_partitions, tile_rows)
        query_tiles_df, _ = _build_tiles(
            _route_to_partitions(self._comparable(queries), self.router, visits),
            num_partitions,
            tile_rows,
        )
        tile_id = explode(sequence(lit(0), num_tiles - 1))
        query_tiles_df = query_tiles_df.select(
            "part", col("rows").alias("queries"), tile_id.alias("tile")
        )

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_tile, index_tile in zip(batch["queries"], batch["rows"]):
                    yield from _top_k_in_tile(query_tile.values, index_tile.values, k)

        top_k_df = _top_k_per_query(
            query_tiles_df.join(index_tiles_df, ["part", "tile"]).mapInArrow(
                score_tiles, _SCORED_SCHEMA
            ),
            k,
        )
        return top_k_df.select("query_id", col("rank").cast("int"), "vec_id", "score")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    sample_rows: int = 8192,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need ``vec_id`` and
    ``embedding``; other columns are ignored. The score is the double-precision inner product, ties
    are broken by the smaller id, and a query never matches its own id.

    Rows are excluded if their id is null, or if their vector is null, all zeros, not of the most
    common dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping
    the greatest vector. If there are fewer than ``k`` candidates, all are returned.
    """
    if (index := VectorIndex.build(vectors, sample_rows)) is None:
        result_schema = "query_id bigint, rank int, vec_id bigint, score double"
        return vectors.sparkSession.createDataFrame([], result_schema)
    recalls = index.recall_by_visits(queries, k)
    # Probe enough partitions that even the smallest ones total k rows besides the query itself.
    min_rows_probed = np.cumsum(sorted(_count_partition_rows(index.rows, len(recalls))))
    visits = min(
        len(recalls), 1 + max(np.sum(recalls < recall), np.sum(min_rows_probed <= k))
    )
    log.info(
        "Visiting %d of %d parts: recall %.3f",
        visits,
        len(recalls),
        recalls[visits - 1],
    )
    return index.search(queries, k, int(visits))
