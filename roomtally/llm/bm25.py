"""A BM25 inverted index, searched with block-max WAND (Ding and Suel, 2011).

A query is a set of terms, with one cursor per term's posting list. The search is vectorized: the
cursors of many queries form the rows of one matrix and advance together at each step.
"""

import numpy as np
import pandas as pd

from roomtally.llm.batches import sizes_to_offsets, ranges

K1, B = 1.2, 0.75
# A term is a stop word if its document frequency exceeds both this fraction and this count.
_STOP_SHARE, _STOP_COUNT = 0.04, 8
_POSTING_MASK = (1 << 32) - 1


def compute_impacts(entry_ids: np.ndarray, word_hashes: np.ndarray) -> pd.DataFrame:
    """Compute the normalized BM25 weight (``impact``) of each ``word`` in each ``entry``.

    An entry's impacts sum to 1, so one threshold works for both short and long entries. Stop words
    are dropped unless they account for most of the entry's weight.
    """
    postings = (
        pd.DataFrame({"word": word_hashes, "entry": entry_ids})
        .value_counts()
        .sort_index()
    )
    postings = postings.reset_index(name="frequency")
    lengths = np.bincount(entry_ids)
    term_freq = postings["frequency"]
    doc_freq = postings.groupby("word")["entry"].transform("size")
    idf = np.log1p((len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = K1 * (1 - B + B * lengths[postings["entry"]] / lengths.mean())
    weight = idf * term_freq * (K1 + 1) / (term_freq + length_norm)

    def sum_by_entry(values: pd.Series) -> pd.Series:
        return values.groupby(postings["entry"]).transform("sum")

    is_stop_word = doc_freq > max(_STOP_COUNT, _STOP_SHARE * len(lengths))
    is_indexed = ~is_stop_word | (
        2 * sum_by_entry(weight * is_stop_word) > sum_by_entry(weight)
    )
    postings["impact"] = weight / sum_by_entry(weight * is_indexed)
    return postings.loc[is_indexed, ["word", "entry", "impact"]]


class Bm25Index:
    """An inverted index built from parallel arrays of zero-based entry ids and word hashes."""

    def __init__(
        self, entry_ids: np.ndarray, word_hashes: np.ndarray, block_size: int = 32
    ) -> None:
        postings = compute_impacts(entry_ids, word_hashes)
        self._words = pd.Index(postings["word"].unique())
        # Terminate each posting list with a zero-impact sentinel one past the last entry id.
        sentinel_id = int(entry_ids.max()) + 1
        sentinels = pd.DataFrame(
            {"word": self._words, "entry": sentinel_id, "impact": 0.0}
        )
        postings = pd.concat([postings, sentinels]).sort_values(["word", "entry"])
        term = self.terms(postings["word"].to_numpy())
        entry = postings["entry"].to_numpy()
        self._impact = postings["impact"].to_numpy()
        self._keys = term << 32 | entry
        # A cursor packs the entry id and posting index into one integer, so cursors sort by entry.
        self._cursors = entry << 32 | np.arange(len(entry))

        sizes = np.bincount(term)
        self._list_starts = sizes_to_offsets(sizes)[:-1]
        list_max = np.maximum.reduceat(self._impact, self._list_starts)
        self._list_max = np.where(entry < sentinel_id, list_max[term], 0)
        block_starts = np.flatnonzero(
            ranges(np.zeros_like(sizes), sizes) % block_size == 0
        )
        self._block_max = np.maximum.reduceat(self._impact, block_starts)
        self._block_last_keys = np.maximum.reduceat(self._keys, block_starts)

    def terms(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is not indexed."""
        return self._words.get_indexer(word_hashes)

    def score(self, term_ids: np.ndarray, entry_id: int) -> float:
        """Score one entry against the query terms, without applying a threshold."""
        keys = np.unique(term_ids[term_ids >= 0]) << 32 | entry_id
        postings = np.searchsorted(self._keys, keys)
        return float(self._impact[postings[self._keys[postings] == keys]].sum())

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return ``(query_id, entry_id, score)`` for every match scoring at least ``threshold``.

        ``query_ids`` and ``term_ids`` are parallel arrays. ``threshold`` must be positive.
        """
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        term_counts = np.bincount(pairs >> 32)
        cursors = np.full(
            (len(term_counts), term_counts.max(initial=0) + 1), self._cursors[-1]
        )
        in_use = np.arange(cursors.shape[1]) < term_counts[:, None]
        cursors[in_use] = self._cursors[self._list_starts[pairs & _POSTING_MASK]]

        results = []
        active_ids = np.arange(len(term_counts))
        while True:
            cursors.sort(axis=1)
            may_pass = (
                self._list_max.take(cursors & _POSTING_MASK).cumsum(axis=1) >= threshold
            )
            has_pivot = may_pass[:, -1]
            if not has_pivot.any():
                return results
            active_ids = active_ids[has_pivot]
            cursors = cursors[has_pivot]
            pivots = (
                cursors[np.arange(len(active_ids)), may_pass[has_pivot].argmax(axis=1)]
                >> 32
            )
            scores = self._step(cursors, pivots, threshold)
            hits = scores >= threshold
            results += zip(
                active_ids[hits].tolist(), pivots[hits].tolist(), scores[hits].tolist()
            )

    def _step(
        self, cursors: np.ndarray, pivots: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Advance the cursors at or before each pivot; return the pivot scores (0 if unscored)."""
        to_advance = cursors < ((pivots + 1) << 32)[:, None]
        counts = np.count_nonzero(to_advance, axis=1)
        offsets = sizes_to_offsets(counts)[:-1]
        postings = cursors[to_advance] & _POSTING_MASK
        term_prefixes = self._keys[postings] & ~_POSTING_MASK

        blocks = np.searchsorted(
            self._block_last_keys, term_prefixes | np.repeat(pivots, counts)
        )
        may_pass = np.add.reduceat(self._block_max[blocks], offsets) >= threshold
        is_scored = may_pass & (cursors[:, 0] >> 32 == pivots)
        scores = np.add.reduceat(self._impact[postings], offsets) * is_scored

        # If the block-max bound is below the threshold, no entry can match before the next block
        # boundary or the next posting list's cursor, so skip to whichever comes first.
        block_ends = (
            np.minimum.reduceat(self._block_last_keys[blocks] & _POSTING_MASK, offsets)
            + 1
        )
        next_list_entry = cursors[np.arange(len(cursors)), counts] >> 32
        targets = np.where(
            may_pass, pivots + is_scored, np.minimum(block_ends, next_list_entry)
        )
        target_keys = term_prefixes | np.repeat(targets, counts)
        cursors[to_advance] = self._cursors[np.searchsorted(self._keys, target_keys)]
        return scores
