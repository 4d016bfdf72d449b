"""Split documents into units for passage deduplication, and remove duplicate spans.

Three unit types are compared as a whole. A paragraph is a single line. A block is a maximal run of
consecutive lines that are each shorter than ``min_words``. A window starts at any line of a block
and covers the fewest lines that total at least ``min_words``, so a passage produces the same
windows regardless of the surrounding lines.

A stretch is a word n-gram of length ``min_words``. A seam is the text covered by a run of stretches
that cross line breaks, so every stretch belongs to exactly one paragraph or seam.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtally.llm.batches import (
    list_array,
    sizes_to_offsets,
    chunk_slices,
    ranges,
    struct_array,
)
from roomtally.llm.hashing import ngram_hashes, xxh64
from roomtally.llm.minhash import (
    compute_band_keys,
    compute_sliding_band_keys,
    tune_bands,
)
from roomtally.llm.words import TokenizedTexts

UNITS_SCHEMA = """doc_id bigint, digest bigint, first_word bigint, end_word bigint, unit bigint,
    is_window boolean, bands array<bigint>, stretch_bands array<bigint>"""
EVIDENCE_SCHEMA = """doc_id bigint, unit bigint, is_window boolean, bands array<bigint>, size bigint,
    shingles array<bigint>, stretches array<struct<at: int, stretch: bigint>>"""
SPANS_SCHEMA = "array<struct<first_word: bigint, end_word: bigint>>"

_SEAM, _PARAGRAPH, _BLOCK, _WINDOW = range(4)


@dataclass(frozen=True)
class DuplicateRule:
    """Thresholds for detecting duplicate passages.

    Any ``min_words`` consecutive words that recur verbatim are an exact duplicate. Paragraphs,
    blocks and windows are near duplicates if the Jaccard similarity of their shingles (of length
    ``shingle_words``) is at least ``similarity``. LSH banding finds a pair at that threshold with
    probability ``recall``, and more similar pairs with higher probability.

    A paragraph or block shorter than ``paragraph_words`` is only removed as part of a longer
    passage. The default is the minimum length at which one word can be replaced without falling
    below the default similarity.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    paragraph_words: int = 13

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words < self.min_words:
            raise ValueError(
                "A shingle needs at least one word, and fewer than min_words"
            )
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("Similarity and recall lie between 0 and 1")


def _split_into_units(
    words: TokenizedTexts, rule: DuplicateRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each unit's start word index, exclusive end index and type, in text order."""
    min_words = rule.min_words
    min_unit_words = np.clip(rule.paragraph_words, rule.shingle_words, min_words)
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_bounds = np.union1d(line_breaks, words.bounds)
    line_starts = line_bounds[:-1]
    line_ends = line_bounds[1:]
    line_sizes = np.diff(line_bounds)
    is_paragraph = line_sizes >= min_unit_words
    is_long = line_sizes >= min_words

    block_bounds = np.union1d(
        words.bounds, np.append(line_starts[is_long], line_ends[is_long])
    )
    is_block = (np.diff(np.searchsorted(line_bounds, block_bounds)) > 1) & (
        np.diff(block_bounds) >= min_unit_words
    )
    remaining_words = (
        block_bounds[np.searchsorted(block_bounds, line_starts, side="right")]
        - line_starts
    )
    window_starts = line_starts[~is_long & (remaining_words >= min_words)]

    stretch_ends = np.arange(len(words)) + min_words
    crosses_line = (stretch_ends > np.repeat(line_ends, line_sizes)) & (
        stretch_ends <= np.repeat(words.bounds[1:], words.counts)
    )
    seam_bounds = np.flatnonzero(np.diff(crosses_line, prepend=False))
    spans = {
        _SEAM: (seam_bounds[::2], seam_bounds[1::2] + min_words - 1),
        _PARAGRAPH: (line_starts[is_paragraph], line_ends[is_paragraph]),
        _BLOCK: (block_bounds[:-1][is_block], block_bounds[1:][is_block]),
        _WINDOW: (
            window_starts,
            line_bounds[np.searchsorted(line_bounds, window_starts + min_words)],
        ),
    }
    unit_starts, unit_ends = map(np.concatenate, zip(*spans.values()))
    unit_types = np.repeat(
        np.array(list(spans), np.uint8), [len(starts) for starts, _ in spans.values()]
    )
    order = np.argsort(unit_starts, kind="stable")
    return unit_starts[order], unit_ends[order], unit_types[order]


def _iter_tokenized_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield batch[chunk], TokenizedTexts(batch["text"][chunk])


def sign_units(
    batches: Iterator[pa.RecordBatch], rule: DuplicateRule
) -> Iterator[pa.RecordBatch]:
    """Split documents into units and yield their LSH band keys as ``UNITS_SCHEMA`` rows.

    ``unit`` is a hash of the unit's words. ``bands`` is empty for seams.
    """
    num_bands, rows_per_band = tune_bands(rule.similarity, rule.recall)
    for docs, words in _iter_tokenized_chunks(batches):
        starts, ends, unit_types = _split_into_units(words, rule)
        if not len(starts):
            continue
        has_bands = unit_types != _SEAM
        doc_indices = words.text_of(starts)
        unit_hashes = (
            xxh64(words.hashes.view(np.uint8), 8 * starts, 8 * ends) + unit_types
        )

        # Units overlap, so compute band keys in place and drop the keys for the gaps between units.
        shingles = np.append(
            ngram_hashes(words.hashes, rule.shingle_words), np.uint64(0)
        )
        shingle_bounds = np.column_stack([starts, ends - rule.shingle_words + 1])[
            has_bands
        ]
        band_keys = compute_band_keys(
            shingles, shingle_bounds.ravel(), num_bands, rows_per_band
        )[::2]

        has_stretches = np.isin(unit_types, (_SEAM, _PARAGRAPH)) & (
            ends - starts >= rule.min_words
        )
        stretch_counts = (ends - starts - rule.min_words + 1) * has_stretches
        stretch_keys = compute_sliding_band_keys(words.hashes, rule.min_words)[
            ranges(starts, stretch_counts)
        ]
        offsets = sizes_to_offsets(stretch_counts)
        is_run_start = stretch_keys != np.roll(stretch_keys, 1)
        is_run_start[offsets[:-1][has_stretches]] = True
        run_starts = np.flatnonzero(is_run_start)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "digest": docs["digest"].take(doc_indices),
                "first_word": starts - words.bounds[doc_indices],
                "end_word": ends - words.bounds[doc_indices],
                "unit": unit_hashes.view(np.int64),
                "is_window": unit_types == _WINDOW,
                "bands": list_array(
                    band_keys.ravel().view(np.int64), num_bands * has_bands
                ),
                "stretch_bands": list_array(
                    stretch_keys[run_starts].view(np.int64),
                    np.diff(np.searchsorted(run_starts, offsets)),
                ),
            }
        )


def gather_evidence(
    batches: Iterator[pa.RecordBatch], rule: DuplicateRule
) -> Iterator[pa.RecordBatch]:
    """Yield ``EVIDENCE_SCHEMA`` rows for the candidate units in each document's ``suspects``.

    Each row holds the unit's distinct shingles if the whole unit had an LSH collision, plus the
    offset and hash of each stretch whose band key collided.
    """
    for docs, words in _iter_tokenized_chunks(batches):
        candidates = docs["suspects"].flatten()
        doc_indices = pc.list_parent_indices(docs["suspects"]).to_numpy()
        starts, ends = (
            candidates.field(name).to_numpy() + words.bounds[doc_indices]
            for name in ("first_word", "end_word")
        )
        has_bands = pc.list_value_length(candidates.field("bands")).to_numpy() > 0
        shingles = ngram_hashes(words.hashes, rule.shingle_words).view(np.int64)
        sizes = (ends - starts - rule.shingle_words + 1) * has_bands
        shingle_sets = [
            pc.unique(shingles[start : start + size])
            for start, size in zip(starts, sizes)
        ]
        sizes = np.array(list(map(len, shingle_sets)))

        has_stretches = (
            pc.list_value_length(candidates.field("stretch_bands")).to_numpy() > 0
        )
        stretch_counts = (ends - starts - rule.min_words + 1) * has_stretches
        stretch_starts = ranges(starts, stretch_counts)
        unit_indices = np.repeat(np.arange(len(starts)), stretch_counts)
        stretch_keys = compute_sliding_band_keys(words.hashes, rule.min_words)[
            stretch_starts
        ].view(np.int64)
        collisions = np.flatnonzero(
            pc.is_in(stretch_keys, candidates.field("stretch_bands").flatten())
        )
        stretch_starts = stretch_starts[collisions]
        unit_indices = unit_indices[collisions]
        stretches = struct_array(
            at=(stretch_starts - starts[unit_indices]).astype(np.int32),
            stretch=ngram_hashes(words.hashes, rule.min_words)[stretch_starts].view(
                np.int64
            ),
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "unit": candidates.field("unit"),
                "is_window": candidates.field("is_window"),
                "bands": candidates.field("bands"),
                "size": sizes,
                "shingles": list_array(pa.concat_arrays(shingle_sets), sizes),
                "stretches": list_array(
                    stretches, np.bincount(unit_indices, minlength=len(starts))
                ),
            }
        )


def merge_spans(lists: pa.Array) -> pa.Array:
    """Sort each non-empty ``SPANS_SCHEMA`` list and merge overlapping or adjacent spans."""
    row_indices = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
    spans = lists.flatten()
    starts = np.sort(row_indices << 32 | spans.field("first_word").to_numpy())
    ends = np.sort(row_indices << 32 | spans.field("end_word").to_numpy())
    is_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, is_gap)]
    ends = ends[np.append(is_gap, True)]
    merged = struct_array(first_word=starts & 0xFFFFFFFF, end_word=ends & 0xFFFFFFFF)
    return list_array(merged, np.bincount(starts >> 32))


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given byte ranges and join the remaining segments.

    The separator is a newline if the removed range contained or bordered one, otherwise a space.
    """
    segments = [text[: starts[0]].rstrip()]
    gap_start = len(segments[0])
    for end, next_start in zip(ends, [*starts[1:], len(text)]):
        segment = text[end:next_start].lstrip()
        segment_start = next_start - len(segment)
        if segment and segments[-1]:
            segments.append(b"\n" if b"\n" in text[gap_start:segment_start] else b" ")
        segments.append(segment.rstrip() if next_start < len(text) else segment)
        gap_start = segment_start + len(segments[-1])
    return b"".join(segments)


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the merged ``SPANS_SCHEMA`` spans from each text; return null where spans is null."""
    cleaned_texts = []
    for chunk in chunk_slices(texts):
        words = TokenizedTexts(texts[chunk])
        for row, (text, row_spans) in enumerate(zip(texts[chunk], spans[chunk])):
            if not row_spans.is_valid:
                cleaned_texts.append(None)
                continue
            first_words, end_words = (
                field.to_numpy() + words.bounds[row]
                for field in row_spans.values.flatten()
            )
            starts, ends = (
                np.array([words.starts[first_words], words.ends[end_words - 1]])
                - words.offsets[row]
            )
            cleaned_texts.append(
                _remove_spans(text.as_buffer().to_pybytes(), starts, ends)
            )
    return pa.array(cleaned_texts, pa.string())
