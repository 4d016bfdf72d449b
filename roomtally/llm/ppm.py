"""Prediction by partial matching (Cleary and Witten, 1984) with a static model.

A byte is coded in the longest context in which it occurred during training. Each longer context
that occurred without that byte costs an escape, whose count is the number of distinct bytes seen in
that context (Moffat's method C). Bytes ruled out by an escape are excluded from shorter contexts,
so the probabilities of all 256 bytes always sum to one.

An n-gram is a byte plus its context, packed into an integer with that byte least significant.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from roomtally.llm.batches import CHUNK_BYTES, flatten_to_bytes

MAX_ORDER = 7


def _low_bytes_mask(byte_count: int) -> int:
    return (1 << 8 * byte_count) - 1


def grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte in bounded chunks, with each chunk's text offsets.

    The context before the start of a text is padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = flatten_to_bytes(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), CHUNK_BYTES):
        size = min(CHUNK_BYTES, len(data) - start)
        ngrams = np.zeros(size, np.uint64)
        for pos in range(start, start + order + 1):
            ngrams <<= 8
            ngrams |= padded[pos : pos + size]
        for context_len in range(order):
            indices = offsets - start + context_len
            ngrams[indices[(indices >= 0) & (indices < size)]] |= _low_bytes_mask(
                order + 1
            ) - _low_bytes_mask(context_len + 1)
        yield ngrams, np.clip(offsets - start, 0, size)


class _TreeLevel(NamedTuple):
    """The nodes of a context tree at one depth; ``grams`` and ``contexts`` are sorted."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def _search_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries


class ContextTree:
    """A PPM model of one language, built from its n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.order = order
        self._depths: list[_TreeLevel] = []
        for depth in range(order + 1):
            level_ngrams, ngram_ids = np.unique(
                ngrams & _low_bytes_mask(depth + 1), return_inverse=True
            )
            contexts, context_ids = np.unique(level_ngrams >> 8, return_inverse=True)
            ngram_counts = np.bincount(ngram_ids, counts)
            escape_counts = np.bincount(context_ids)
            context_totals = np.bincount(context_ids, ngram_counts) + escape_counts
            # Counts are static, so each escape's exclusions can be precomputed into its cost.
            excluded_prob = np.bincount(context_ids, 2.0 ** -self.bits(level_ngrams))
            escape_bits = -np.log2(escape_counts / context_totals / (1 - excluded_prob))
            gram_bits = -np.log2(ngram_counts / context_totals[context_ids])
            self._depths.append(
                _TreeLevel(level_ngrams, gram_bits, contexts, escape_bits)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        pending_rows = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._depths))):
            suffixes = ngrams[pending_rows] & _low_bytes_mask(depth + 1)
            indices, is_coded = _search_sorted(level.grams, suffixes)
            bits[pending_rows[is_coded]] += level.gram_bits[indices[is_coded]]
            pending_rows = pending_rows[~is_coded]
            indices, is_escaped = _search_sorted(
                level.contexts, suffixes[~is_coded] >> 8
            )
            bits[pending_rows[is_escaped]] += level.escape_bits[indices[is_escaped]]
        bits[pending_rows] += 8
        return bits


def compute_code_lengths(texts: pa.Array, trees: Sequence[ContextTree]) -> np.ndarray:
    """Return code lengths in bits as a (texts, trees) matrix. All trees must share one order."""
    lengths = np.zeros((len(texts), len(trees)))
    for ngrams, offsets in grams(texts, trees[0].order):
        ngram_ids, unique_ngrams = pd.factorize(ngrams, sort=True, size_hint=1 << 15)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        for column, tree in enumerate(trees):
            bits = tree.bits(unique_ngrams).take(ngram_ids)
            lengths[nonempty_rows, column] += np.add.reduceat(
                bits, offsets[nonempty_rows]
            )
    return lengths
