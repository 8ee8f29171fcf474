"""Remove every occurrence of recurring phrases, such as disclaimers and templates, using Aho-Corasick automata.

A single automaton for the whole corpus would not fit on one machine, and scanning every document against every shard
would take quadratic time. Phrases are therefore sharded by seed, and each document segment is scanned only by the
automaton that can match it; see :mod:`washline.llm.stretches`.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from washline.llm.stretches import (
    MATCH_SCHEMA,
    SamplingConfig,
    CandidateSegments,
    encode_words,
)
from washline.llm.words import mix64, window_hashes, window_starts
from washline.llm.workers import Columns

SAMPLING = SamplingConfig(words=35, seed_words=14)

# Each word is encoded as one character for the automaton. Starting at this code point avoids the surrogate range.
_FIRST_SYMBOL = 0x10000


def remove_phrases(
    docs: DataFrame, sampling: SamplingConfig = SAMPLING, shard_size: int = 512
) -> DataFrame:
    """Remove every word covered by an n-gram of ``sampling.words`` words that occurs more than once.

    Repeats within a document count, and all occurrences are removed. Words are compared exactly, ignoring whitespace.
    N-grams are counted on the input, not on the text left after removal. See :meth:`CandidateSegments.remove` for the
    output columns.

    Every row is kept and treated as a separate document regardless of its id, so duplicate rows lose their text. A
    null text becomes an empty string, and a text shorter than one n-gram is unchanged.
    """
    segments = CandidateSegments.of(docs, sampling)
    return segments.remove(
        segments.map_shards(
            partial(_find_phrase_matches, length=sampling.words),
            MATCH_SCHEMA,
            shard_size,
        )
    )


def find_recurring_phrases(
    docs: DataFrame, sampling: SamplingConfig = SAMPLING, shard_size: int = 512
) -> DataFrame:
    """Return each ``phrase`` that :func:`remove_phrases` matches and its ``n_occurrences``, for review before removal.

    A long passage is reported as multiple overlapping phrases.
    """
    summarize_fn = partial(_summarize_phrases, length=sampling.words)
    return CandidateSegments.of(docs, sampling).map_shards(
        summarize_fn, "phrase string, n_occurrences long", shard_size
    )


class _Phrases(NamedTuple):
    """The word offsets of one occurrence of each phrase in a shard, and the phrase's occurrence count."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def _build_phrases(
    word_ids: np.ndarray, bounds: np.ndarray, copy_counts: np.ndarray, length: int
) -> _Phrases:
    """Count a shard's n-grams and merge consecutive recurring ones that always occur together into phrases.

    Any occurrence of one of these n-grams is part of an occurrence of the whole phrase. Matching phrases therefore
    covers the same words as matching their n-grams, with a much smaller automaton.
    """
    starts, segment_idx = window_starts(bounds, length)
    hashes = window_hashes(mix64(word_ids.astype(np.uint64) + np.uint64(1)), length)[
        starts
    ]
    ngram_ids, counts = _factorize_with_totals(hashes, copy_counts[segment_idx])
    same_segment = segment_idx[1:] == segment_idx[:-1]
    _, pair_counts = _factorize_with_totals(
        ngram_ids[:-1] * len(ngram_ids) + ngram_ids[1:],
        copy_counts[segment_idx[1:]] * same_segment,
    )
    is_boundary = ~(
        same_segment & (pair_counts == counts[:-1]) & (pair_counts == counts[1:])
    )
    first_idx = np.flatnonzero(np.append(True, is_boundary))
    last_idx = np.flatnonzero(np.append(is_boundary, True))
    _, unique_idx = np.unique(ngram_ids[first_idx], return_index=True)
    unique_idx = unique_idx[counts[first_idx[unique_idx]] > 1]
    return _Phrases(
        starts[first_idx[unique_idx]],
        starts[last_idx[unique_idx]] + length,
        counts[first_idx[unique_idx]],
    )


def _find_phrase_matches(stretches: pa.RecordBatch, length: int) -> Columns:
    """Build an automaton from a shard's phrases and scan the shard's segments for matches."""
    word_ids, bounds = encode_words(stretches)
    phrases = _build_phrases(word_ids, bounds, stretches["copies"].to_numpy(), length)
    symbols = (word_ids + _FIRST_SYMBOL).astype("<u4").tobytes().decode("utf-32-le")

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start, end in zip(phrases.starts.tolist(), phrases.ends.tolist()):
        automaton.add_word(symbols[start:end])
    automaton.make_automaton()

    matches = [
        (row_idx, last_idx + 1 - match_length, last_idx + 1)
        for row_idx in range(stretches.num_rows if len(automaton) else 0)
        for last_idx, match_length in automaton.iter(
            symbols[bounds[row_idx] : bounds[row_idx + 1]]
        )
    ]
    segment_idx, starts, ends = np.array(matches, np.int32).reshape(-1, 3).T
    return {
        "digest": stretches["digest"].take(segment_idx),
        "start": starts,
        "end": ends,
        "spared": [None] * len(matches),
    }


def _summarize_phrases(stretches: pa.RecordBatch, length: int) -> Columns:
    phrases = _build_phrases(
        *encode_words(stretches), stretches["copies"].to_numpy(), length
    )
    words = b" ".join(stretches["text"].to_pylist()).split()
    texts = [
        b" ".join(words[start:end]) for start, end in zip(phrases.starts, phrases.ends)
    ]
    return {"phrase": texts, "n_occurrences": phrases.counts}


def _factorize_with_totals(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal values and return each element's group id and its group's total weight."""
    _, group_ids = np.unique(values, return_inverse=True)
    return group_ids, np.bincount(group_ids, weights).astype(np.int64)[group_ids]
