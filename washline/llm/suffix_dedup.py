"""Deduplicate long passages using word-level sparse suffix arrays.

A full suffix array has an entry for every word in the corpus. The sparse array samples only suffixes that start at a
minimizer (about one in sixteen) and is partitioned by prefix into shards that tasks sort independently.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from washline.llm.stretches import (
    MATCH_SCHEMA,
    SamplingConfig,
    CandidateSegments,
    encode_words,
)
from washline.llm.workers import Columns, find_run_boundaries

SAMPLING = SamplingConfig(words=50, seed_words=19)

_UNIQUE, _FIRST, _LATER = range(3)


def remove_repeats(
    docs: DataFrame, sampling: SamplingConfig = SAMPLING, shard_size: int = 2048
) -> DataFrame:
    """Deduplicate passages of at least ``sampling.words`` words, keeping only the first occurrence of each.

    A word is ``repeated`` if it is part of such a passage that also occurs elsewhere, in the same or another document.
    It is ``removed`` if the passage has an earlier occurrence, ordered by ``doc_id`` and then by position. Words are
    compared exactly and whitespace is ignored. Results are identical to those of a full suffix array; see
    :meth:`CandidateSegments.remove` for the output columns.

    No rows are dropped. Null text becomes an empty string, and text below the minimum passage length is unchanged. Rows
    with the same id are ordered by text hash. Rows with the same id and text count as duplicates of each other, but
    neither is treated as the earlier occurrence.
    """
    candidates = CandidateSegments.of(docs, sampling)
    return candidates.remove(
        candidates.map_shards(
            partial(_find_repeats, length=sampling.words), MATCH_SCHEMA, shard_size
        )
    )


def _find_repeats(stretches: pa.RecordBatch, length: int) -> Columns:
    """Sort a shard's sampled suffixes, compare adjacent ones, and extend their matches in both directions.

    Each suffix is truncated at the end of its segment; longer matches are continued by another sampled suffix.
    """
    codes, bounds = encode_words(stretches)
    seed_offsets = stretches["seed_at"].to_numpy()
    copies = stretches["copies"].to_numpy()
    sizes = np.diff(bounds)
    doc_ids, doc_keys, segment_starts = (
        field.to_numpy() for field in stretches["first"].flatten()
    )
    occurrence_rank = np.argsort(
        np.lexsort((segment_starts + seed_offsets, doc_keys, doc_ids))
    )

    # One row per suffix, including its left context, aligned on the suffix start. Pad with -1 outside the segment.
    max_lookback = int(seed_offsets.max())
    offsets = seed_offsets[:, None] + np.arange(-max_lookback, length)
    in_bounds = (offsets >= 0) & (offsets < sizes[:, None])
    aligned_codes = np.where(
        in_bounds, codes.take(bounds[:-1, None] + offsets, mode="clip"), -1
    )

    labels = np.full(len(codes), _UNIQUE, np.int8)
    order = np.lexsort(aligned_codes[:, max_lookback:].T[::-1])
    for lookback in range(max_lookback + 1):
        # Extend left: a stable sort on the preceding word also orders the extended suffixes. This can make new pairs
        # adjacent, so a match is found even if a third suffix initially sorted between the two matching ones.
        order = order[seed_offsets[order] >= lookback]
        order = order[
            np.argsort(aligned_codes[order, max_lookback - lookback], kind="stable")
        ]
        suffixes = order[seed_offsets[order] - lookback + length <= sizes[order]]
        group_ids = _label_matching_runs(
            aligned_codes[
                suffixes, max_lookback - lookback : max_lookback - lookback + length
            ]
        )
        min_rank = np.minimum.reduceat(
            occurrence_rank[suffixes], find_run_boundaries(group_ids)[:-1]
        )[group_ids]
        suffix_labels = np.where(occurrence_rank[suffixes] == min_rank, _FIRST, _LATER)
        is_repeated = np.bincount(group_ids, copies[suffixes])[group_ids] > 1
        labels[(bounds[suffixes] + seed_offsets[suffixes] - lookback)[is_repeated]] = (
            suffix_labels[is_repeated]
        )
    return _matches_to_spans(stretches, bounds, labels, length)


def _label_matching_runs(suffixes: np.ndarray) -> np.ndarray:
    """Extend matches right by assigning a group id to each run of sorted suffixes that match on every word."""
    is_new_group = np.zeros(len(suffixes), bool)
    is_new_group[1:] = (suffixes[1:] != suffixes[:-1]).any(axis=1)
    return np.cumsum(is_new_group)


def _matches_to_spans(
    stretches: pa.RecordBatch, bounds: np.ndarray, labels: np.ndarray, length: int
) -> Columns:
    """Merge matches that start at consecutive words into spans."""
    run_bounds = find_run_boundaries(labels)
    is_repeated = labels[run_bounds[:-1]] != _UNIQUE
    starts = run_bounds[:-1][is_repeated]
    ends = run_bounds[1:][is_repeated] - 1 + length
    segment_indices = np.searchsorted(bounds, starts, "right") - 1
    return {
        "digest": stretches["digest"].take(segment_indices),
        "start": starts - bounds[segment_indices],
        "end": ends - bounds[segment_indices],
        "spared": stretches["first"].take(
            pa.array(segment_indices, mask=labels[starts] != _FIRST)
        ),
    }
