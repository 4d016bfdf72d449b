"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

A token sequence is the encoding of its text if and only if every adjacent pair, encoded on its own,
yields the same two tokens. So among the tokens that end a prefix, exactly one can follow the last
token of the preceding text, and the prefix's count is that text's count plus one. Counts can
decrease as a prefix grows, when a character completes a long token, so they cannot be derived from
the encoding of the full text.
"""

from array import array
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from roomtally.llm.batches import binary_array, flatten_to_bytes, sizes_to_offsets

# SentencePiece replaces spaces with this character and prepends one to every text.
SPACE = "▁"
_CACHE_SIZE = 1 << 18


class PrefixCounter:
    """Count prefix tokens for a SentencePiece BPE vocabulary with byte fallback, given its scores."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = dict(scores)
        char_pairs = {pair for piece in scores for pair in pairwise(map(ord, piece))}
        left, right = np.array(list(char_pairs), np.int64).reshape(-1, 2).T
        mergeable_chars = np.union1d(left, right)
        self._letter = np.zeros(0x110000, np.uint16)
        self._letter[mergeable_chars] = np.arange(len(mergeable_chars)) + 1
        self._may_merge = np.zeros((len(mergeable_chars) + 1,) * 2, bool)
        self._may_merge[self._letter[left], self._letter[right]] = True

    @cached_property
    def _tokens(self) -> ahocorasick.Automaton:
        """An automaton matching each piece or single character, with its length and token cost."""
        automaton = ahocorasick.Automaton()
        for token in {*self._scores, *"".join(self._scores)}:
            automaton.add_word(token, (token, len(token), self._cost(token)))
        automaton.make_automaton()
        return automaton

    def _cost(self, token: str) -> int:
        return 1 if token in self._scores else len(token.encode())

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merging (highest score first, then leftmost) yields these two tokens."""
        symbols = [*left, *right]
        boundary = len(left)
        get_score = self._scores.get
        while len(symbols) > 1:
            scores = [get_score(a + b, -np.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -np.inf:
                break
            pos = scores.index(best_score)
            if pos == boundary - 1:
                return False
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            boundary -= pos < boundary
        return len(symbols) == 1 + bool(left)

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        return lru_cache(_CACHE_SIZE)(self._stay_apart)

    def _solve(self, code_points: bytes) -> bytes:
        """Return the token count delta for each character of a segment, packed as int32."""
        segment = code_points.decode("utf-32-le")
        if len(segment) == 1:
            return array("i", [self._cost(segment)]).tobytes()
        last_tokens = [""]
        counts = [0]
        deltas = array("i")
        may_follow = self._may_follow
        for end_pos, (token, length, cost) in self._tokens.iter(segment):
            if end_pos == len(deltas) and may_follow(last_tokens[-length], token):
                deltas.append(counts[-length] + cost - counts[-1])
                counts.append(counts[-length] + cost)
                last_tokens.append(token)
        return deltas.tobytes()

    @cached_property
    def _changes(self) -> Callable[[bytes], bytes]:
        cached_solve = lru_cache(_CACHE_SIZE)(self._solve)
        return lambda segment: (cached_solve if len(segment) <= 128 else self._solve)(
            segment
        )

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token counts for prefix lengths 0, 1, 2, ... and each text's offset.

        No token can span two characters that are never adjacent in a vocabulary piece. Texts are
        split at those positions into segments, mostly words, and each distinct segment is
        processed once.
        """
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        normalized = " ".join(["", *texts]).replace(" ", SPACE)
        code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
        char_ids = self._letter.take(code_points).astype(np.intp)
        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = ~self._may_merge.take(
            char_ids[:-1] * len(self._may_merge) + char_ids[1:]
        )
        is_boundary[offsets] = True
        segments = binary_array(
            code_points, 4 * np.flatnonzero(is_boundary)
        ).dictionary_encode()
        segment_deltas = map(
            self._changes, segments.dictionary.to_numpy(zero_copy_only=False)
        )
        deltas, _ = flatten_to_bytes(
            pa.array(segment_deltas, pa.large_binary()).take(segments.indices)
        )
        cumulative = sizes_to_offsets(deltas.view(np.int32))
        counts = cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets))
        counts[offsets[:-1]] = 0
        return counts, offsets
