"""Word shingle sets and one-permutation MinHash signatures.

One-permutation hashing is from Li, Owen and Zhang (NIPS 2012), and densification of empty bins from Shrivastava,
"Optimal Densification for Fast and Accurate Minwise Hashing" (ICML 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from washline.llm.words import WordIndex, mix64, window_hashes
from washline.llm.workers import find_run_boundaries


def compute_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after lowercasing ASCII letters.

    A text shorter than ``shingle_words`` yields a single shingle of all its words. A text without words yields none.
    """
    words = WordIndex([text.lower() for text in texts])
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.first.tolist()):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(sorted_hashes[find_run_boundaries(sorted_hashes)[:-1]])
        else:
            shingle_sets.append(
                np.array(
                    [xxh3_64_intdigest(word_hashes[start:end])] if end > start else [],
                    np.uint64,
                )
            )
    return shingle_sets


def compute_signatures(shingle_sets: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``n_bins`` values for each set, one row per set.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets. The hash range is
    split into bins, each of which keeps its minimum hash. An empty bin probes other bins in its own pseudorandom order,
    which is the same for all sets, and copies the first non-empty one. An empty set yields all zeros.
    """
    hashes = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    flat_indices = set_indices * n_bins + _assign_bins(hashes, n_bins)
    min_positions = find_run_boundaries(flat_indices)[:-1]
    signatures = np.zeros((len(shingle_sets), n_bins), np.uint64)
    filled = np.zeros((len(shingle_sets), n_bins), bool)
    signatures.put(flat_indices[min_positions], hashes[min_positions])
    filled.put(flat_indices[min_positions], True)

    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for attempt in count(1):
        if not len(rows):
            return signatures
        probes = _assign_bins(
            mix64(np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64)),
            n_bins,
        )[bins]
        found = filled[rows, probes]
        signatures[rows[found], bins[found]] = signatures[rows[found], probes[found]]
        rows, bins = rows[~found], bins[~found]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket key, seeded with the band number."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for start in range(0, signatures.shape[1], n_bands):
        keys = mix64(mix64(keys) + signatures[:, start : start + n_bands])
    return keys.view(np.int64)


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).astype(
        np.int64
    )
