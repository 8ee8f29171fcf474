"""Exact similarity self-join: find all strings within edit distance 2 without an all-pairs comparison.

Strings are bucketed so that every matching pair shares a bucket, initially by blocking key and length. Small buckets
are compared pairwise. Oversized buckets are split using the pigeonhole principle: if the shorter string of a pair is
divided into four segments, two edits leave at least two segments unchanged, at a known offset in the longer string
(Li et al., "Pass-Join", PVLDB 2011). Strings that agree on the unchanged segments form a new bucket. Their remainders
are half as long and still within two edits, so a bucket that is still oversized is split again on the remainder.
There are no false negatives.

Within a bucket, a 64-bit fingerprint prunes almost all non-matching pairs before the edit distance is computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame

from washline.functions.columns import alias_expressions
from washline.operators.skew import broadcast_if_small, lookup
from washline.session import checkpoint_to_storage

MAX_EDITS = 2
_NUM_SEGMENTS = 4

# Columns carried over unchanged when an entry is rebucketed.
_PASSTHROUGH_COLUMNS = ("block", "text", "fingerprint", "longer", "extra")

# A bucket is oversized if both join sides exceed this row count. Up to this size, comparing is cheaper than splitting.
MAX_BUCKET_SIZE = 256

# Each character bigram toggles the bit it hashes to. An edit removes at most two bigrams and adds at most two,
# so it changes at most four bits.
_FINGERPRINT_SQL = """
    aggregate(zip_with(chars, slice(chars, 2, size(chars)), (one, next) -> hash(one, next)),
              0L, (bits, pair) -> bits ^ shiftleft(1L, pair))
"""
_BITS_PER_EDIT = 4


def find_similar_pairs(
    texts: DataFrame,
    blocking_keys: Sequence[str],
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each pair of distinct strings in the same block that are at most two code point edits apart, once.

    ``texts`` must contain distinct rows of the ``blocking_keys`` columns and ``text``. The result has the
    ``blocking_keys`` columns, ``text_a``, ``text_b`` and ``distance``.
    """
    tokenized = texts.selectExpr(
        f"struct({', '.join(blocking_keys)}) AS block",
        "text",
        "split(text, '') AS chars",
    )
    # Emit each string once as the shorter side of a pair, and once per possible length difference as the longer side.
    side_values = ", ".join(
        ["false, 0", *(f"true, {length_diff}" for length_diff in range(MAX_EDITS + 1))]
    )
    entries = (
        checkpoint_to_storage(
            tokenized.select(
                "block", "text", *alias_expressions(fingerprint=_FINGERPRINT_SQL)
            )
        )
        .selectExpr("*", f"stack({MAX_EDITS + 2}, {side_values}) AS (longer, extra)")
        .selectExpr(
            "*", "text AS rest", "xxhash64(block, length(text) - extra) AS bucket"
        )
    )
    matches = []
    while not (
        oversized := checkpoint_to_storage(
            _find_oversized_buckets(entries, max_bucket_size)
        )
    ).isEmpty():
        oversized = broadcast_if_small(oversized)
        matches.append(
            _compare_within_buckets(lookup(entries, oversized, ["bucket"], "left_anti"))
        )
        affixes = broadcast_if_small(
            checkpoint_to_storage(
                _common_affix_lengths(lookup(entries, oversized, ["bucket"]))
            )
        )
        entries = checkpoint_to_storage(
            _split_buckets(_strip_common_affixes(lookup(entries, affixes, ["bucket"])))
        )
    matches.append(_compare_within_buckets(entries))
    return (
        reduce(DataFrame.unionByName, matches)
        .distinct()
        .select("block.*", "text_a", "text_b", "distance")
    )


def _compare_within_buckets(entries: DataFrame) -> DataFrame:
    shorter = entries.filter("NOT longer").selectExpr(
        "bucket", "block", "text AS text_a", "fingerprint AS bits_a"
    )
    longer = entries.filter("longer").selectExpr(
        "bucket", "block", "text AS text_b", "fingerprint AS bits_b"
    )
    is_candidate = f"bit_count(bits_a ^ bits_b) <= {_BITS_PER_EDIT * MAX_EDITS}"
    is_ordered = "length(text_a) < length(text_b) OR text_a < text_b"
    distance = f"IF({is_candidate} AND ({is_ordered}), levenshtein(text_a, text_b, {MAX_EDITS}), -1) AS distance"
    pairs = shorter.join(longer, ["bucket", "block"])
    return pairs.selectExpr("block", "text_a", "text_b", distance).filter(
        "distance > 0"
    )


def _find_oversized_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the buckets to split, with the length of their shorter-side remainders as ``size``.

    A two-character remainder cannot be split and does not need to be: strings that differ only there all match.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        *alias_expressions(
            size="min(length(rest) - extra)",
            smaller_side="least(count_if(longer), count_if(NOT longer))",
        )
    )
    return bucket_stats.filter(
        f"smaller_side > {max_bucket_size} AND size > {MAX_EDITS}"
    ).select("bucket", "size")


def _common_affix_lengths(entries: DataFrame) -> DataFrame:
    """Return the common prefix length (``head``) and suffix length (``tail``) of each bucket's remainders."""
    bounds = entries.groupBy("bucket", "size").agg(
        *alias_expressions(
            low="min(rest)",
            high="max(rest)",
            low_end="min(reverse(rest))",
            high_end="max(reverse(rest))",
        )
    )
    prefix_length_sql = (
        "size(filter(sequence(1, size), n -> left({0}, n) = left({1}, n)))"
    )
    prefixes = bounds.selectExpr(
        "*", f"{prefix_length_sql.format('low', 'high')} AS head"
    )
    return prefixes.selectExpr(
        "bucket",
        "head",
        f"least({prefix_length_sql.format('low_end', 'high_end')}, size - head) AS tail",
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix shared by a whole bucket, as in numbered placeholder names.

    They neither affect the edit distance nor help distinguish the strings.
    """
    remainder_sql = "substring(rest, head + 1, length(rest) - head - tail) AS rest"
    return entries.selectExpr(*_PASSTHROUGH_COLUMNS, remainder_sql, "bucket")


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign each entry to one new bucket per applicable two-segment edit pattern."""
    patterns_sql = ", ".join(
        f"struct({i} AS i, {j} AS j, {shift} AS shift, {gain} AS gain)"
        for i, j, shift, gain in _edit_patterns()
    )
    shorter_length = "(length(rest) - extra)"
    segments = (
        entries.selectExpr("*", f"inline(array({patterns_sql}))")
        .filter("gain = extra AND (longer OR shift = 0)")
        .selectExpr(
            "*",
            f"int({shorter_length} * i div {_NUM_SEGMENTS}) AS start_i",
            f"int({shorter_length} * (i + 1) div {_NUM_SEGMENTS}) + shift AS end_i",
            f"int({shorter_length} * j div {_NUM_SEGMENTS}) + shift AS start_j",
            f"int({shorter_length} * (j + 1) div {_NUM_SEGMENTS}) + gain AS end_j",
        )
        .filter("start_i <= end_i AND start_j <= end_j")
    )
    unchanged = "left(rest, start_i), substring(rest, end_i + 1, start_j - end_i), substring(rest, end_j + 1)"
    edited = "substring(rest, start_i + 1, end_i - start_i), substring(rest, start_j + 1, end_j - start_j)"
    return segments.selectExpr(
        *_PASSTHROUGH_COLUMNS,
        f"concat({edited}) AS rest",
        f"xxhash64(bucket, i, j, {unchanged}) AS bucket",
    )


def _edit_patterns() -> list[tuple[int, int, int, int]]:
    """List each pair of edited segments, with the shift of the text between them and the total length gain.

    Adjacent segment pairs cover edits within a single segment, so non-adjacent segments have exactly one edit each.
    """
    patterns = []
    for (i, j), gain in product(
        combinations(range(_NUM_SEGMENTS), 2), range(MAX_EDITS + 1)
    ):
        shifts = (
            [0]
            if j == i + 1
            else [shift for shift in (-1, 0, 1) if abs(gain - shift) <= 1]
        )
        patterns += [(i, j, shift, gain) for shift in shifts]
    return patterns
