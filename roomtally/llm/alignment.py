"""Longest common subsequence (LCS) of two lists of lines in linear memory (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line_id in left:
        match_lengths = lengths[:-1] + (right == line_id)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], match_lengths))
    return lengths


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _iter_lcs_indices(
    left: np.ndarray, right: np.ndarray, indices: np.ndarray
) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = len(left) - suffix_len
    yield from (*indices[:prefix_len], *indices[end:])
    left = left[prefix_len:end]
    indices = indices[prefix_len:end]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) == 1 and left[0] in right:
        yield indices[0]
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        backward_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = (_lcs_lengths(left[:mid], right) + backward_lengths).argmax()
        yield from _iter_lcs_indices(left[:mid], right[:split], indices[:mid])
        yield from _iter_lcs_indices(left[mid:], right[split:], indices[mid:])


def find_common_line_indices(left: Sequence[str], right: Sequence[str]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    line_to_id = {
        line: line_id for line_id, line in enumerate(set(left).intersection(right))
    }
    if not line_to_id:
        return set()
    indices = np.array([index for index, line in enumerate(left) if line in line_to_id])
    left_ids = np.array([line_to_id[left[index]] for index in indices])
    right_ids = np.array([line_to_id[line] for line in right if line in line_to_id])
    return set(map(int, _iter_lcs_indices(left_ids, right_ids, indices)))
