"""Bloom filter cascade (Larisch et al., "CRLite", 2017) for exact membership in a known universe.

The first level stores the member keys. The second stores the first level's false positives from
the universe, the third the members that match the second, and so on until no false positives
remain. A key in the universe is a member if and only if it passes an odd number of levels.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, arrow_udf, bit_or

from roomtally.llm.batches import broadcast_model, flatten_to_bytes, list_array
from roomtally.llm.hashing import mix64, xxh64
from roomtally.llm.shuffles import settle

# Each level costs a few Spark jobs, so use more probes than is space-optimal to get fewer levels.
_MIN_PROBES = 6


@dataclass(frozen=True)
class _BloomLayout:
    """Hashing parameters of a level: each key maps to ``probes`` bits in ``words`` 64-bit words."""

    seed: int
    probes: int
    words: int

    def places(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, offsets = flatten_to_bytes(keys)
        hashes = xxh64(data, offsets[:-1], offsets[1:], self.seed)
        for _ in range(self.probes):
            hashes = mix64(hashes + 1)
            yield ((hashes >> 6) % self.words).astype(np.int64), np.uint64(1) << (
                hashes & 63
            )


@dataclass(frozen=True)
class _BloomLevel:
    layout: _BloomLayout
    bits: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        return np.all(
            [
                self.bits[word_idx] & mask > 0
                for word_idx, mask in self.layout.places(keys)
            ],
            axis=0,
        )


@dataclass(frozen=True)
class BloomCascade:
    """Set membership filter. Results may be wrong for keys outside the universe it was built for."""

    levels: Sequence[_BloomLevel]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask indicating which keys are members."""
        levels_passed = np.zeros(len(keys), np.int64)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.passes(keys.take(candidates))]
            levels_passed[candidates] += 1
        return levels_passed % 2 == 1

    def listed_among(self, spark: SparkSession, keys: Column) -> Column:
        """Filter an array column of keys down to the members, without a join."""
        broadcast_cascade = broadcast_model(spark, self)

        def filter_members(key_lists: pa.Array) -> pa.Array:
            flat_keys = key_lists.flatten()
            encoded = flat_keys.dictionary_encode()
            is_member = broadcast_cascade.value.contains(encoded.dictionary)[
                encoded.indices.to_numpy()
            ]
            row_indices = pc.list_parent_indices(key_lists).to_numpy()[is_member]
            return list_array(
                flat_keys.filter(is_member),
                np.bincount(row_indices, minlength=len(key_lists)),
            )

        return arrow_udf(filter_members, "array<string>")(keys)


def _build_level(keys: DataFrame, layout: _BloomLayout) -> _BloomLevel:
    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_idx, mask in layout.places(batch["key"]):
                yield pa.record_batch({"word": word_idx, "bit": mask.view(np.int64)})

    by_word = keys.mapInArrow(emit_bit_masks, "word bigint, bit bigint").groupBy("word")
    nonzero_words = by_word.agg(bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(layout.words, np.int64)
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return _BloomLevel(layout, bits.view(np.uint64))


def _filter_by_level(keys: DataFrame, level: _BloomLevel) -> DataFrame:
    broadcast_level = broadcast_model(keys.sparkSession, level)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_keys = batch["key"].unique()
            yield pa.record_batch(
                {
                    "key": distinct_keys.filter(
                        broadcast_level.value.passes(distinct_keys)
                    )
                }
            )

    return keys.mapInArrow(filter_batches, "key string").distinct()


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = 256 << 20
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

    Both inputs need a non-null string column ``key`` and may contain duplicates. The universe is
    scanned twice and only its false positives are shuffled. The cascade uses
    ``1.44 * log2(universe / members)`` bits per member, and at least 9. It must fit in memory on
    every worker, so exceeding ``max_bytes`` raises ``ValueError``; the default allows 100 million
    members in a universe of 10^12.
    """
    positives = settle(members.select("key").distinct(), "listed-keys")
    negatives = universe.select("key")
    (negative_count,) = negatives.agg(approx_count_distinct("key")).first()
    levels: list[_BloomLevel] = []
    while positive_count := positives.count():
        probes = max(_MIN_PROBES, round(math.log2(1 + negative_count / positive_count)))
        layout = _BloomLayout(
            len(levels), probes, math.ceil(positive_count * probes / math.log(2) / 64)
        )
        if 8 * (layout.words + sum(level.layout.words for level in levels)) > max_bytes:
            raise ValueError(f"The cascade needs more than max_bytes={max_bytes}")
        levels.append(_build_level(positives, layout))
        false_positives = _filter_by_level(negatives, levels[-1])
        if len(levels) == 1:
            false_positives = false_positives.join(positives, "key", "left_anti")
        positives, negatives, negative_count = (
            settle(false_positives, "false-positives"),
            positives,
            positive_count,
        )
    return BloomCascade(levels)
