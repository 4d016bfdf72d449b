"""Vectorized 64-bit hashing of short byte strings and word n-grams."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a bijective bit mixer on unsigned 64-bit integers."""
    values = (values ^ (values >> 33)) * _P2
    values = (values ^ (values >> 29)) * _P3
    return values ^ (values >> 32)


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute the XXH64 hash of each slice of ``data``.

    The overhead of one library call per word would exceed the cost of hashing, so slices shorter
    than one stripe use a vectorized implementation of the specification.
    """
    sizes = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = sizes.astype(np.uint64) + (seed + _P5) % 2**64
    for offset in (0, 8, 16):
        rows = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_left(lanes[starts[rows] + offset] * _P2, 31) * _P1
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * _P1 + _P4
    tails = lanes[starts + (sizes & ~7)]
    rows = np.flatnonzero((sizes & 4) > 0)
    hashes[rows] = (
        _rotate_left(hashes[rows] ^ (tails[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tails[rows] >>= 32
    for byte in range(3):
        rows = np.flatnonzero((sizes & 3) > byte)
        hashes[rows] = (
            _rotate_left(hashes[rows] ^ (tails[rows] >> 8 * byte & 0xFF) * _P5, 11)
            * _P1
        )
    hashes = mix64(hashes)

    rows = np.flatnonzero(sizes >= _STRIPE_BYTES)
    buffer = memoryview(padded)
    long_slices = zip(starts[rows].tolist(), ends[rows].tolist())
    digests = (
        xxhash.xxh64_intdigest(buffer[start:end], seed) for start, end in long_slices
    )
    hashes[rows] = np.fromiter(digests, np.uint64, len(rows))
    return hashes


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every word n-gram, in time independent of ``n``."""
    count = len(word_hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(word_hashes), _P1, np.uint64))
    inverse_powers = np.cumprod(np.full(count, pow(_P1, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return mix64((prefix_sums[n:] - prefix_sums[:-n]) * inverse_powers)
