"""Candidate generation and span removal shared by both passage deduplicators.

The *seed* of a sliding word window is its minimizer: the shorter n-gram within it that has the smallest hash. Identical
windows have identical seeds, and consecutive windows usually share one. A *segment* is the text covered by all
consecutive windows that share the same seed occurrence. Every window therefore belongs to exactly one segment, and all
of its duplicates belong to segments with the same seed. Most segments have a unique seed and are never shuffled.

Skew from frequent passages is mitigated in two ways. Identical segments are aggregated into one row with a count, and
segments with a hot seed are split into individual windows, which are partitioned by a hash of their full text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, size, struct, when
from xxhash import xxh3_128_digest

from washline.llm.frames import (
    left_join_as_struct,
    doc_key_columns,
    select_keyed_texts,
    sanitize_text,
)
from washline.llm.words import WordIndex, window_hashes, window_starts
from washline.llm.workers import (
    Columns,
    map_groups,
    map_texts,
    find_run_boundaries,
    with_computed_columns,
)
from washline.operators.skew import lookup
from washline.session import stored

# Deduplicator output: a duplicated word span within a segment. ``spared`` identifies the single occurrence of the
# segment, if any, in which the span is retained.
MATCH_SCHEMA = (
    "digest binary, start int, end int, spared struct<id: long, key: long, at: int>"
)

_OCCURRENCE_SCHEMA = "key long, id long, route long, digest binary, text binary, seed_at int, starts array<int>"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = f"text string, n_words long, n_repeated long, n_removed long, repeated {_SPANS_TYPE}, removed {_SPANS_TYPE}"


@dataclass(frozen=True)
class SamplingConfig:
    """Minimizer sampling settings: window length ``words``, seed length ``seed_words`` and skew threshold ``crowd``.

    A seed that occurs more than ``crowd`` times is treated as a hot key. Only ``words`` affects results. Shorter seeds
    produce fewer segments but more false-positive candidates.
    """

    words: int
    seed_words: int
    crowd: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.words:
            raise ValueError("a seed has at least one word, and fewer than a window")


@dataclass(frozen=True)
class CandidateSegments:
    """Segments of ``docs`` whose seed occurs more than once, with the position of every occurrence."""

    docs: DataFrame
    occurrences: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, sampling: SamplingConfig) -> CandidateSegments:
        """Build candidates in two passes over the texts: count the seeds, then extract segments with repeated seeds."""
        texts = select_keyed_texts(docs).drop("doc_id")
        seeds_df = stored(
            map_texts(
                texts, partial(_extract_seeds, sampling=sampling), "key long, seed long"
            )
        )
        seed_counts_df = seeds_df.groupBy("seed").count().filter("count > 1")
        repeated_seeds_by_key = lookup(seeds_df, seed_counts_df, ["seed"]).groupBy(
            "key"
        )
        candidate_seeds_df = repeated_seeds_by_key.agg(
            collect_set("seed").alias("seeds"),
            collect_set(when(col("count") > sampling.crowd, col("seed"))).alias(
                "crowded"
            ),
        )
        extract = partial(_extract_segments, sampling=sampling)
        return cls(
            docs,
            stored(
                map_texts(
                    texts.join(stored(candidate_seeds_df), "key"),
                    extract,
                    _OCCURRENCE_SCHEMA,
                )
            ),
        )

    def map_shards(
        self, func: Callable[[pa.RecordBatch], Columns], schema: str, shard_size: int
    ) -> DataFrame:
        """Apply ``func`` to shards of about ``shard_size`` distinct segments, with duplicate windows co-located.

        Each segment has a ``digest``, its whitespace-normalized ``text``, the word offset of its seed (``seed_at``),
        its occurrence count (``copies``) and the location of its ``first`` occurrence: the document's ``id`` and
        ``key``, and the word offset ``at``.
        """
        distinct_df = self.occurrences.groupBy("route", "digest", "seed_at").agg(
            F.first("text", ignorenulls=True).alias("text"),
            F.sum(size("starts")).alias("copies"),
            F.min(struct("id", "key", col("starts")[0].alias("at"))).alias("first"),
        )
        return map_groups(distinct_df, "route", func, schema, shard_size)

    def remove(self, matches_df: DataFrame) -> DataFrame:
        """Join :data:`MATCH_SCHEMA` rows to all occurrences of their segments and remove the spans from the documents.

        Adds ``n_words``, the ``repeated`` and ``removed`` spans (zero-based word offsets into the input, end
        exclusive), and their word counts ``n_repeated`` and ``n_removed``. ``text`` is replaced by the remaining text,
        with its whitespace preserved.
        """
        matched_occurrences_df = self.occurrences.select(
            "digest", "key", "id", "starts"
        ).join(stored(matches_df), "digest")
        spans_df = matched_occurrences_df.withColumn("at", explode("starts"))
        span = expr(
            "array(at + start, at + end, int(NOT spared <=> struct(id, key, at)))"
        )
        doc_spans_df = stored(
            spans_df.groupBy("key", "id").agg(collect_set(span).alias("spans"))
        )
        joined_df, doc_matches = left_join_as_struct(
            self.docs, doc_spans_df, **doc_key_columns()
        )
        return with_computed_columns(
            joined_df,
            _remove_spans_batch,
            _RESULT_SCHEMA,
            sanitize_text(),
            doc_matches.spans,
        ).drop(doc_matches)


def encode_words(segments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a shard's words, returning the zero-based codes and each segment's offset into them."""
    words = pc.split_pattern(segments["text"], b" ")
    return (
        words.flatten().dictionary_encode().indices.to_numpy(),
        words.offsets.to_numpy().astype(np.int64),
    )


class _SeedRuns(NamedTuple):
    """Per-segment arrays: text index, seed hash, and the start word index of the seed, first window and last window."""

    text: np.ndarray
    seed: np.ndarray
    seed_word: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _find_seed_runs(words: WordIndex, sampling: SamplingConfig) -> _SeedRuns:
    starts, text_indices = window_starts(words.first, sampling.words)
    seed_hashes = window_hashes(words.hashes(), sampling.seed_words)
    # Pack the position into the low 32 bits so the minimum also gives the argmin, with ties going to the leftmost.
    position_mask = np.uint64(0xFFFFFFFF)
    rolling_min = (seed_hashes & ~position_mask) | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    seeds_per_window = sampling.words - sampling.seed_words + 1
    width = 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    seed_positions = (rolling_min[starts] & position_mask).astype(np.int64)
    bounds = find_run_boundaries(seed_positions)
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    return _SeedRuns(
        text_indices[first_idx],
        seed_hashes[seed_positions[first_idx]].view(np.int64),
        seed_positions[first_idx],
        starts[first_idx],
        starts[last_idx],
    )


def _extract_seeds(docs: pa.RecordBatch, sampling: SamplingConfig) -> Columns:
    runs = _find_seed_runs(WordIndex(docs["text"].to_pylist()), sampling)
    return {"key": docs["key"].take(runs.text), "seed": runs.seed}


def _extract_segments(docs: pa.RecordBatch, sampling: SamplingConfig) -> Columns:
    words = WordIndex([b" ".join(text.split()) for text in docs["text"].to_pylist()])
    runs = _find_seed_runs(words, sampling)
    is_candidate = np.isin(runs.seed, docs["seeds"].flatten().to_numpy())
    hot_seeds = set(docs["crowded"].flatten().to_pylist())
    doc_offsets = words.first.tolist()

    segments: dict[bytes, tuple[int, int, bytes]] = {}
    occurrences: dict[tuple[int, bytes], list[int]] = defaultdict(list)
    for doc_idx, seed, seed_word, first, last in zip(
        *(column[is_candidate].tolist() for column in runs)
    ):
        is_hot = seed in hot_seeds
        for start, last_start in (
            ((pos, pos) for pos in range(first, last + 1))
            if is_hot
            else [(first, last)]
        ):
            text = words.data[
                words.starts[start] : words.ends[last_start + sampling.words - 1]
            ]
            digest = xxh3_128_digest(text)
            if digest not in segments:
                partition_key = int.from_bytes(digest[:8], signed=True)
                segments[digest] = (
                    (partition_key, 0, text)
                    if is_hot
                    else (seed, seed_word - start, text)
                )
            occurrences[doc_idx, digest].append(start - doc_offsets[doc_idx])

    doc_indices = np.array([doc_idx for doc_idx, _ in occurrences], np.int64)
    digests = [digest for _, digest in occurrences]
    # Only one copy of a segment's text is needed, so emit it only on the segment's first row in this batch.
    texts = {digest: text for digest, (_, _, text) in segments.items()}
    return {
        "key": docs["key"].take(doc_indices),
        "id": docs["id"].take(doc_indices),
        "route": [segments[digest][0] for digest in digests],
        "digest": digests,
        "text": [texts.pop(digest, None) for digest in digests],
        "seed_at": [segments[digest][1] for digest in digests],
        "starts": list(occurrences.values()),
    }


def _remove_spans_batch(
    texts: Sequence[bytes], spans: Sequence[list[list[int]] | None]
) -> Columns:
    words = WordIndex(texts)
    repeated = [
        _merge_spans((start, end) for start, end, _ in doc_spans or ())
        for doc_spans in spans
    ]
    removed = [
        _merge_spans(
            (start, end)
            for start, end, should_remove in doc_spans or ()
            if should_remove
        )
        for doc_spans in spans
    ]
    return {
        "text": [
            (
                _remove_word_spans(words, text_idx, doc_spans)
                if doc_spans
                else texts[text_idx]
            )
            for text_idx, doc_spans in enumerate(removed)
        ],
        "n_words": words.counts(),
        "n_repeated": [
            sum(end - start for start, end in doc_spans) for doc_spans in repeated
        ],
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in removed
        ],
        "repeated": repeated,
        "removed": removed,
    }


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_word_spans(
    words: WordIndex, text_idx: int, spans: list[tuple[int, int]]
) -> bytes:
    """Remove word spans and their trailing whitespace from a text, or the leading whitespace for a span at the end."""
    starts = words.starts[words.first[text_idx] : words.first[text_idx + 1]]
    retained_parts = []
    cursor = words.text_starts[text_idx]
    for start, end in spans:
        retained_parts.append(words.data[cursor : starts[start]])
        if end == len(starts):
            return b"".join(retained_parts).rstrip()
        cursor = starts[end]
    return b"".join(
        [*retained_parts, words.data[cursor : words.text_starts[text_idx + 1] - 1]]
    )
