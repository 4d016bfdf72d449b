"""Benchmark decontamination: detect training documents that leak test items.

Items are indexed with BM25 in chunks of at most ``STRIDE`` words. Each document is split into
passages of twice that length with 50% overlap, so every chunk of a leaked item is fully contained
in some passage. Each passage is run as a query, and every item above the threshold is verified by
exact word n-gram overlap with its question and answer. A second index holds each item's long
n-grams; matching one counts as a leak regardless of the overlap ratio. Documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    inline_outer,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from roomtally.llm.batches import (
    broadcast_model,
    map_texts,
    sizes_to_offsets,
    ranges,
    sanitize_text,
)
from roomtally.llm.bm25 import Bm25Index
from roomtally.llm.hashing import ngram_hashes
from roomtally.llm.shuffles import settle
from roomtally.llm.words import NOT_SPACE_OR_PUNCTUATION, TokenizedTexts

STRIDE = 64
SHARD_BYTES = 8 << 20
_METRIC_COLUMNS = ("overlap", "question_overlap", "answer_overlap", "bm25")
_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), **dict.fromkeys(_METRIC_COLUMNS, pa.float64())})
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a document leaks a benchmark item.

    An item is retrieved if a passage scores at least ``min_bm25``, as a fraction of an item chunk's
    score against itself. An item word is matched if it belongs to an n-gram of ``gram_words`` words
    that also occurs in or near those passages. The item has leaked if at least ``min_overlap`` of
    its question, or of its question and answer combined, is matched, and the matches cover at least
    ``min_words`` words or the whole item. Items shorter than ``gram_words`` words are too short to
    be evidence of a leak and are ignored.

    Regardless of score and overlap, an item has also leaked if the document contains ``run_words``
    consecutive words from its question, from its answer, or spanning both.
    """

    min_bm25: float = 0.4
    gram_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 13


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), NOT_SPACE_OR_PUNCTUATION)


def _runs(words: TokenizedTexts, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of every n-gram that does not cross a text boundary."""
    starts = ranges(words.bounds[:-1], np.maximum(words.counts - ngram_size + 1, 0))
    return starts, ngram_hashes(words.hashes, ngram_size)[starts]


class _BenchmarkShardIndex:
    """The BM25 and long n-gram indexes for one benchmark shard."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        questions, answers = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        words = _words(
            pc.binary_join_element_wise(questions, answers.fill_null(""), " ")
        )
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._question_words = np.where(
            answers.is_valid(),
            _words(questions).counts,
            words.counts - words.counts // 4,
        )
        sizes = np.where(words.counts >= rule.gram_words, words.counts, 0)
        chunk_counts = -(-sizes // STRIDE)
        self._item_of_part = np.repeat(np.arange(len(sizes)), chunk_counts)
        item = np.repeat(np.arange(len(sizes)), sizes)
        pos = ranges(np.zeros_like(sizes), sizes)
        chunk_ids = (
            sizes_to_offsets(chunk_counts)[item]
            + pos * chunk_counts[item] // sizes[item]
        )
        indexed_hashes = words.hashes[words.bounds[item] + pos]
        self._index = Bm25Index(chunk_ids, indexed_hashes) if len(chunk_ids) else None

        word_to_chunk = np.full(len(words), -1)
        word_to_chunk[words.bounds[item] + pos] = chunk_ids
        starts, ngrams = _runs(words, rule.run_words)
        postings = pd.DataFrame({"run": ngrams, "part": word_to_chunk[starts]})
        postings = postings[postings["part"] >= 0].drop_duplicates().sort_values("run")
        ngrams, posting_counts = np.unique(postings["run"], return_counts=True)
        self._runs = pd.Index(ngrams)
        self._run_offsets = sizes_to_offsets(posting_counts)
        self._run_parts = postings["part"].to_numpy()

    def _retrieve(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(row, passage_start, item, score)`` for each BM25 hit."""
        if self._index is None:
            return
        terms = self._index.terms(words.hashes)
        in_vocab = np.flatnonzero(terms >= 0)
        rows = np.repeat(np.arange(len(words.counts)), words.counts)[in_vocab]
        stride = (in_vocab - words.bounds[rows]) // STRIDE
        passage_counts = np.maximum(1, (words.counts - 1) // STRIDE)
        offsets = sizes_to_offsets(passage_counts)
        passages = offsets[rows] + np.clip(
            [stride - 1, stride], 0, passage_counts[rows] - 1
        )
        hits = self._index.search(
            passages.ravel(), np.tile(terms[in_vocab], 2), self._rule.min_bm25
        )
        for passage, chunk, score in hits:
            row = np.searchsorted(offsets, passage, side="right") - 1
            passage_start = words.bounds[row] + (passage - offsets[row]) * STRIDE
            yield row, passage_start, self._item_of_part[chunk], score

    def _quotations(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield hits like :meth:`_retrieve` for passages where a long n-gram match starts."""
        starts, ngrams = _runs(words, self._rule.run_words)
        ngrams = self._runs.get_indexer(ngrams)
        starts = starts[ngrams >= 0]
        ngrams = ngrams[ngrams >= 0]
        rows = words.text_of(starts)
        passage_starts = starts - (starts - words.bounds[rows]) % STRIDE
        chunks_by_passage = defaultdict(set)
        for row, start, ngram in set(
            zip(rows.tolist(), passage_starts.tolist(), ngrams.tolist())
        ):
            ngram_chunks = self._run_parts[
                self._run_offsets[ngram] : self._run_offsets[ngram + 1]
            ]
            chunks_by_passage[row, start].update(ngram_chunks.tolist())
        for (row, start), chunks in chunks_by_passage.items():
            end = min(start + 2 * STRIDE, words.bounds[row + 1])
            terms = self._index.terms(words.hashes[start:end])
            for chunk in chunks:
                yield row, start, self._item_of_part[chunk], self._index.score(
                    terms, chunk
                )

    def _found_words(self, item_hashes: np.ndarray, context: np.ndarray) -> int:
        if not (n := min(self._rule.gram_words, len(item_hashes))):
            return 0
        is_match = np.isin(ngram_hashes(item_hashes, n), ngram_hashes(context, n))
        return np.count_nonzero(np.convolve(is_match, np.ones(n)))

    def _verify(
        self, item: int, context: np.ndarray, has_long_match: bool
    ) -> tuple[float | None, ...] | None:
        """Return the overall, question and answer overlaps if the item leaked, otherwise None."""
        item_hashes = self._hashes[self._bounds[item] : self._bounds[item + 1]]
        question, answer = np.split(item_hashes, [self._question_words[item]])
        q_hits = self._found_words(question, context)
        a_hits = self._found_words(answer, context)
        matches = ((q_hits + a_hits, item_hashes), (q_hits, question), (a_hits, answer))
        overlaps = tuple(
            count / len(hashes) if len(hashes) else None for count, hashes in matches
        )
        is_long_enough = q_hits + a_hits >= min(self._rule.min_words, len(item_hashes))
        has_leaked = (
            is_long_enough
            and max(overlaps[0], overlaps[1] or 0) >= self._rule.min_overlap
        )
        return overlaps if has_leaked or has_long_match else None

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked items for each text."""
        words = _words(texts)
        candidates = defaultdict(list)
        ngram_hits = list(self._quotations(words))
        long_matches = {(row, item) for row, _, item, _ in ngram_hits}
        for row, passage_start, item, score in (*self._retrieve(words), *ngram_hits):
            candidates[row, item].append((passage_start, score))
        leaks = [[] for _ in range(len(texts))]
        for (row, item), passages in sorted(candidates.items()):
            passage_starts, scores = zip(*passages)
            start = max(min(passage_starts) - STRIDE, words.bounds[row])
            end = min(max(passage_starts) + 3 * STRIDE, words.bounds[row + 1])
            if overlaps := self._verify(
                item, words.hashes[start:end], (row, item) in long_matches
            ):
                leaks[row].append((self._ids[item], *overlaps, round(max(scores), 6)))
        return pa.array(leaks, _LEAKS_TYPE)


def _iter_shard_searches(
    benchmark: DataFrame, rule: LeakRule, shard_bytes: int
) -> Iterator[Column]:
    """Yield one array column per benchmark shard, listing the items leaked by a row's ``text``."""
    answer = make_valid_utf8("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"),
        sanitize_text("text").alias("question"),
        answer.cast("string").alias("answer"),
    ).distinct()
    (size,) = items.agg(
        F.sum(octet_length(concat_ws(" ", "question", "answer")) + 16)
    ).first()
    num_shards = math.ceil((size or 1) / shard_bytes)
    return_type = f"array<struct<item_id: bigint, {', '.join(f'{f}: double' for f in _METRIC_COLUMNS)}>>"

    def build_shard_search(shard_id: int) -> Column:
        shard = items.where(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard_id
        ).toArrow()
        shard = shard.sort_by([(name, "ascending") for name in shard.column_names])
        index = broadcast_model(
            benchmark.sparkSession, _BenchmarkShardIndex(shard, rule)
        )
        return map_texts("text", lambda texts: index.value.leaks(texts), return_type)

    return map(build_shard_search, range(num_shards))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``, with three overlaps and ``bm25``.

    ``benchmark`` needs an integer ``item_id`` and a ``text``. If the item has an ``answer``,
    ``text`` is the question; otherwise the last quarter of its words is treated as the answer.
    Matching ignores case and ASCII punctuation. Null and empty texts never match, duplicate items
    count once, duplicate documents are each reported, ids may be null, and other columns are ignored.

    The benchmark's size is computed first, then it is indexed and broadcast in shards of about
    ``shard_bytes``. Each shard requires one scan of the documents.
    """
    searches = _iter_shard_searches(benchmark, rule, shard_bytes)
    leak_dfs = (docs.select("doc_id", inline_outer(leaks)) for leaks in searches)
    return reduce(DataFrame.unionByName, leak_dfs).where(col("bm25").isNotNull())


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` leaked and worst leak.

    The worst leak has the highest overlap, with ties broken by the other metrics and then item id.
    Each row is evaluated on its own text, even if ids are duplicated or null. Only hits from shards
    after the first need a shuffle; they are joined back on the id and a hash of the text.
    """
    first_search, *other_searches = _iter_shard_searches(benchmark, rule, shard_bytes)
    join_key = struct("doc_id", xxhash64("text")).alias("row")
    leaks_df = docs.select("doc_id", join_key, first_search.alias("leaks"))
    for leaks in other_searches:
        hits = docs.select(join_key, leaks.alias("more")).where(F.size("more") > 0)
        merged_leaks = concat("leaks", coalesce("more", array())).alias("leaks")
        leaks_df = leaks_df.join(hits.dropDuplicates(["row"]), "row", "left")
        leaks_df = leaks_df.select("doc_id", "row", merged_leaks)

    def severity_key(leak: Column) -> Column:
        return struct(
            *(leak[name].alias(name) for name in (*_METRIC_COLUMNS, "item_id"))
        )

    report = leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(array_distinct("leaks.item_id")).cast("bigint").alias("n_items"),
        array_max(transform("leaks", severity_key)).alias("worst"),
    )
    return report.select("doc_id", "contaminated", "n_items", "worst.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows whose ``text`` leaks a benchmark item, as defined by :func:`find_leaks`.

    Rows are filtered on their own text during the scan, so ids are unused and no join is needed.
    The remaining rows are materialized between shards so that a task holds only one index.
    """
    for shard_id, leaks in enumerate(
        _iter_shard_searches(benchmark, rule, shard_bytes)
    ):
        docs = (settle(docs, "partly-clean") if shard_id else docs).where(
            F.size(leaks) == 0
        )
    return docs
