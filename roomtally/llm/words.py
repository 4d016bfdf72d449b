"""Vectorised word tokenization for batches of texts, using arrays instead of Python strings."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtally.llm.batches import flatten_to_bytes, sizes_to_offsets
from roomtally.llm.hashing import xxh64

# Word definition used by most operators: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _byte_lookup_table(pattern: str) -> bytes:
    return bytes(bool(re.fullmatch(pattern, chr(value))) for value in range(256))


NOT_SPACE = _byte_lookup_table(WORD_PATTERN)
NOT_SPACE_OR_PUNCTUATION = _byte_lookup_table(r"[0-9a-z\x80-\xFF]")


class TokenizedTexts:
    """A batch of non-null texts, ASCII-lowercased and tokenized into runs of ``word_bytes``.

    Words are indexed across the whole batch: text ``i`` contains words ``bounds[i]`` up to
    ``bounds[i + 1]``, exclusive. Word ``j`` is ``data[starts[j]:ends[j]]``, where ``data`` stores
    text ``i`` at ``offsets[i]``, followed by a space.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> None:
        empty, space = pa.array(["", " "], texts.type)
        padded_texts = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
        self.data, self.offsets = flatten_to_bytes(padded_texts)
        self._in_word = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        word_boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return xxh64(self.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word offsets."""
        data = self.data.copy()
        keep_mask = self._in_word.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask], sizes_to_offsets(self.ends - self.starts + 1)
