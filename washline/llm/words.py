"""Vectorized word splitting into UTF-8 byte offsets, and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


class WordIndex:
    """Word offsets for a batch of texts. Text ``t`` has the batch-wide word indices ``first[t]:first[t + 1]``.

    ``data`` holds the concatenated texts, each starting at ``text_starts[t]`` and followed by a newline. Word ``w`` is
    ``data[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b"\n".join([b"", *texts, b" " * 8])
        self.octets = np.frombuffer(self.data, np.uint8)
        is_whitespace = (self.octets == 32) | (self.octets - np.uint8(9) <= 4)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.text_starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash short ranges of ``data`` in bulk, eight bytes at a time. Requires seven bytes of padding after the last."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for idx in pending.tolist():
        hashes[idx] = xxh3_64_intdigest(data[starts[idx] : ends[idx]])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of every window of ``width`` words, at a cost independent of ``width``.

    Includes windows that cross text boundaries; use :func:`window_starts` to select those that do not.
    """
    n_windows = len(word_hashes) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * _powers(_HASH_BASE, len(word_hashes)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[width:] - prefix_sums[:n_windows])
        * _powers(_HASH_BASE_INVERSE, n_windows)
    )


def window_starts(text_bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and text index of every window of ``width`` words that fits within one text."""
    counts = np.maximum(np.diff(text_bounds) - width + 1, 0)
    return concat_ranges(text_bounds[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i`` into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
