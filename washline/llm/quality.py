"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail the rules, the rest are rarely worth keeping. Small samples are noisy, however (two
failures out of three is weak evidence), so each host's failure rate is first smoothed with empirical Bayes shrinkage:
the fewer documents a host has, the closer its rate moves to the mean across hosts. The amount of shrinkage is estimated
from the corpus by fitting a beta prior to all hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from washline.llm.frames import left_join_as_struct, sanitize_text
from washline.llm.words import WordIndex, window_hashes, window_starts
from washline.llm.workers import Columns, with_computed_columns
from washline.operators.skew import broadcast_if_small
from washline.session import stored

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_lower",
)

# Rule name -> SQL predicate over the quality signals that is true when a document fails the rule.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
}
RULES = {
    **BASE_RULES,
    "repeated_lines": "n_dup_lines >= 3 AND 2 * n_dup_lines > n_lines",
    "symbols": "4 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "n_upper > 3 * n_lower AND 3 * n_upper > word_chars",
}

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class HostPolicy:
    """Host filter settings. A host is rejected if its raw and shrunk failure rates both exceed ``max_failure_rate``.

    ``column`` names the column containing each document's URL, domain or other source identifier.
    """

    column: str = "source"
    max_failure_rate: float = 0.5

    def host(self) -> Column:
        """Extract the lowercase domain without scheme, user info, ``www.``, port or path; null if there is none."""
        source = lower(trim(col(self.column).cast("string")))
        domain = regexp_extract(
            source, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/:?#]*)", 1
        )
        return nullif(domain, lit(""))


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, parameterized by its mean and strength (a pseudo-count of documents)."""

    mean: float
    strength: float

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return a host's posterior mean failure rate given its observed counts."""
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def measure(docs: DataFrame) -> DataFrame:
    """Add the :data:`SIGNALS` columns and ``failed_rules``, the names of the :data:`RULES` each document fails.

    ``word_chars`` counts code points in words, ``n_upper`` and ``n_lower`` count ASCII letters, ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by an 8-gram that occurs more than once in the text. Null or empty text gets all zeros and fails
    ``too_short``.
    """
    signals_df = with_computed_columns(
        docs,
        _compute_signals,
        ", ".join(f"{name} long" for name in SIGNALS),
        sanitize_text(),
    )
    failures = (when(expr(condition), name) for name, condition in RULES.items())
    return signals_df.withColumn("failed_rules", array_compact(array(*failures)))


def evaluate_hosts(
    signals_df: DataFrame, policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Aggregate by ``host`` into ``n_docs``, ``n_failed``, per-rule failure counts, ``shrunk_rate`` and ``rejected``.

    Counts are partially aggregated before the shuffle, so skewed hosts are not a problem.
    """
    rule_counts = (
        count_if(array_contains("failed_rules", name)).alias(name) for name in RULES
    )
    by_host = (
        signals_df.select(policy.host().alias("host"), "failed_rules")
        .filter("host IS NOT NULL")
        .groupBy("host")
    )
    host_stats_df = stored(
        by_host.agg(
            count("*").alias("n_docs"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
            *rule_counts,
        )
    )
    host_rates_df = host_stats_df.withColumn(
        "shrunk_rate", fit_prior(host_stats_df).shrink(col("n_failed"), col("n_docs"))
    )
    return host_rates_df.withColumn(
        "rejected",
        expr("least(shrunk_rate, n_failed / n_docs)") > policy.max_failure_rate,
    )


def fit_prior(host_stats_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to host failure rates by the method of moments, correcting for small hosts' sampling variance.

    Hosts are weighted equally so that the largest one does not dominate the prior.
    """
    mean, variance, mean_inverse_size = host_stats_df.selectExpr(
        "avg(n_failed / n_docs)", "var_samp(n_failed / n_docs)", "avg(1 / n_docs)"
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTHS
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return BetaPrior(
        mean,
        (
            min(max(1 / correlation - 1, min_strength), max_strength)
            if correlation > 0
            else max_strength
        ),
    )


def judge_documents(
    signals_df: DataFrame, policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Add ``host_rate``, ``host_rejected`` and ``kept`` to the output of :func:`measure`.

    A document is kept if it passes every rule and its host is not rejected. Documents without a host get a null
    ``host_rate`` and are evaluated on the rules alone. No rows are dropped, and every row, including duplicates, counts
    towards its host's rate. ``signals_df`` is scanned twice.
    """
    hosts_df = evaluate_hosts(signals_df, policy).select(
        xxhash64("host").alias("host"), "shrunk_rate", "rejected"
    )
    joined_df, host_result = left_join_as_struct(
        signals_df, broadcast_if_small(hosts_df), host=xxhash64(policy.host())
    )
    is_rejected = coalesce(host_result.rejected, lit(False))
    is_kept = (size("failed_rules") == 0) & ~is_rejected
    return joined_df.withColumns(
        {
            "host_rate": host_result.shrunk_rate,
            "host_rejected": is_rejected,
            "kept": is_kept,
        }
    ).drop(host_result)


def drop_low_quality(docs: DataFrame, policy: HostPolicy = HostPolicy()) -> DataFrame:
    """Return the rows that :func:`judge_documents` marks as kept, preserving the input schema.

    Computing the signals twice is cheaper than materializing or shuffling the text between passes.
    """
    wrapped_df = docs.select(
        struct("*").alias("row"), policy.host().alias("host"), "text"
    )
    flagged_df = judge_documents(
        measure(wrapped_df), HostPolicy("host", policy.max_failure_rate)
    )
    return flagged_df.filter("kept").select("row.*")


def _compute_signals(texts: Sequence[bytes]) -> Columns:
    words = WordIndex(texts)
    octets = words.octets

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(byte_mask, words.text_starts[:-1], dtype=np.int64)

    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.first]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts(),
        "word_chars": word_bytes - count_per_text(octets >> 6 == 0b10),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_upper": count_per_text(octets - np.uint8(ord("A")) < 26),
        "n_lower": count_per_text(octets - np.uint8(ord("a")) < 26),
    }


def _count_repeated_words(words: WordIndex) -> np.ndarray:
    starts, text_indices = window_starts(words.first, REPEAT_WINDOW)
    ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW)[
        starts
    ] + text_indices.astype(np.uint64)
    _, ngram_ids, ngram_counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = ngram_counts[ngram_ids] > 1
    # Count each repeated n-gram only up to the start of the next, so overlapping words are not counted twice.
    covered_counts = np.minimum(
        np.diff(starts[is_repeated], append=len(words.starts)), REPEAT_WINDOW
    )
    return np.bincount(
        text_indices[is_repeated], covered_counts, minlength=len(words.first) - 1
    ).astype(np.int64)
