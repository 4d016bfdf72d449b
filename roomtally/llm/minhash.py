"""MinHash (Broder, 1997) LSH band keys for paragraphs and for sliding word windows within them."""

import math

import numpy as np

from roomtally.llm.hashing import ngram_hashes, mix64


def tune_bands(
    similarity: float, recall: float, max_hashes: int = 48
) -> tuple[int, int]:
    """Return the ``(bands, rows per band)`` that reach ``recall`` for sets of this ``similarity``.

    More rows per band reduce false positives, so this uses as many as ``max_hashes`` allows.
    """

    def required_bands(rows_per_band: int) -> int:
        log_miss_prob = math.log1p(-min(similarity**rows_per_band, recall))
        return math.ceil(math.log1p(-recall) / log_miss_prob)

    rows_per_band = 1
    while (rows_per_band + 1) * required_bands(rows_per_band + 1) <= max_hashes:
        rows_per_band += 1
    return required_bands(rows_per_band), rows_per_band


def compute_band_keys(
    shingles: np.ndarray, starts: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return a row of ``num_bands`` keys for each segment of shingle hashes.

    Segments begin at the offsets in ``starts`` and must be non-empty.
    """
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)) | 1
    )
    keys = np.zeros((num_bands, len(starts)), np.uint64)
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(shingles * multiplier, starts)
        keys[i // rows_per_band] = mix64(keys[i // rows_per_band] ^ min_hashes)
    return keys.T


def compute_sliding_band_keys(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a single-row band key for every sliding window of ``window_size`` words.

    Shingles are a third of the window length. Identical windows always collide regardless of
    position, while common phrases are too short to cause collisions. Adjacent windows usually
    share their minimum hash, so a text has only about three distinct keys per ``window_size`` words.
    """
    covered_words = max(1, window_size // 3)
    min_hashes = ngram_hashes(word_hashes, covered_words)
    max_step = 1
    while step := min(max_step, window_size - covered_words):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words = covered_words + step
        max_step = 2 * max_step
    return min_hashes
