"""Vectorised word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEGMENT_CHARS = 1 << 16


def hash_words(
    texts: Sequence[str], prefix_lengths: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and a 64-bit hash matrix with one column per word, in order.

    A word is a lowercased run of letters, marks and digits. Row 0 holds the whole-word hashes,
    followed by one row of prefix hashes for each length in `prefix_lengths`.
    """
    lowercased = [text.lower() for text in texts]
    joined = f" {' '.join(lowercased)} "
    starts, hashes = [], []
    offset = 0
    while offset < len(joined) - 1:
        end = joined.find(" ", min(offset + _SEGMENT_CHARS, len(joined) - 1))
        segment_starts, segment_hashes = _hash_segment(
            joined[offset : end + 1], prefix_lengths
        )
        starts.append(segment_starts + offset)
        hashes.append(segment_hashes)
        offset = end
    text_ends = np.cumsum([len(text) + 1 for text in lowercased], dtype=np.int64)
    n_words = np.diff(np.searchsorted(np.concatenate(starts), text_ends), prepend=0)
    return np.repeat(np.arange(len(texts)), n_words), np.concatenate(hashes, axis=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class HashSet:
    """A small set of hashes with vectorised membership lookup."""

    _SIEVE_MASK = (1 << 18) - 1

    def __init__(self, members: np.ndarray) -> None:
        self._order = np.argsort(members)
        self._sorted = members[self._order]
        self._sieve = np.zeros(self._SIEVE_MASK + 1, bool)
        self._sieve[members.view(np.int64) & self._SIEVE_MASK] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in `hashes` and the corresponding member indices."""
        candidates = np.flatnonzero(
            self._sieve[hashes.view(np.int64) & self._SIEVE_MASK]
        )
        slots = np.searchsorted(self._sorted, hashes[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[slots] == hashes[candidates]
        return candidates[is_match], self._order[slots[is_match]]


def _hash_segment(
    segment: str, prefix_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word offsets and polynomial hashes, computed as differences of a cumulative sum.

    The segment must start and end with a space.
    """
    codepoints = np.frombuffer(segment.encode("utf-32-le"), np.uint32).astype(np.int64)
    is_word_char = np.zeros(codepoints.max() + 1, bool)
    is_word_char[codepoints] = True
    distinct = np.flatnonzero(is_word_char)
    is_word_char[distinct] = [
        unicodedata.category(chr(code))[0] in "LMN" for code in distinct
    ]
    boundaries = np.flatnonzero(np.diff(is_word_char[codepoints]))
    left, right = boundaries[::2], boundaries[1::2]

    sums = np.cumsum(codepoints.view(np.uint64) * _powers(_BASE, len(codepoints)))
    left_sums = sums[left]
    shift = _powers(_BASE_INVERSE, len(codepoints))[left]
    rows = [(sums[right] - left_sums) * shift]
    for length in prefix_lengths:
        # Add the length so a prefix does not collide with an identical whole word or longer prefix.
        rows.append(
            (sums[np.minimum(right, left + length)] - left_sums) * shift
            + np.uint64(length)
        )
    return left + 1, mix64(np.stack(rows))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
