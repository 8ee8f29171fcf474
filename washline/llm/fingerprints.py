"""Bottom-k (MinHash) text sketches, implemented with built-in Spark functions only.

A sketch holds the ``k`` smallest hashes of a text's distinct word shingles, in ascending order. This is a uniform
sample drawn consistently across texts, so two sketches can be compared to estimate overlap. Results are exact for
texts with fewer than ``k`` shingles. Sketches that are compared or merged must have the same ``k``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from washline.llm.frames import (
    WORD_PATTERN,
    evaluate_once,
    lower_ascii,
    get_unused_column_name,
    sanitize_text,
)

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each document's ``sketch`` and its estimated distinct shingle count, ``n_shingles``.

    Text that is null or has no words produces an empty sketch. Texts that are identical, or differ only in whitespace
    or ASCII case, produce the same sketch. Rows are processed independently, without a shuffle.
    """
    sketches_df = docs.withColumn("sketch", sketch(sanitize_text(), k, shingle_words))
    return sketches_df.withColumn(
        "n_shingles", estimate_distinct_count(col("sketch"), k)
    )


def merge_sketches(
    sketches_df: DataFrame, group_cols: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Aggregate sketches into one ``sketch`` and ``n_shingles`` per group, such as a book or a source.

    Null keys form their own group. Each task emits only its ``k`` smallest hashes per group, so groups can be any
    size. Shingles that span two chunks are missed unless the chunks overlap enough to contain them.
    """
    hash_col = get_unused_column_name(sketches_df)
    hashes_df = sketches_df.select(
        *group_cols, explode_outer("sketch").alias(hash_col)
    ).distinct()
    rank_col = get_unused_column_name(hashes_df)
    ranked_df = hashes_df.withColumn(
        rank_col,
        row_number().over(
            Window.partitionBy(*group_cols).orderBy(asc_nulls_last(hash_col))
        ),
    )
    merged_df = (
        ranked_df.filter(col(rank_col) <= k)
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(hash_col)).alias("sketch"))
    )
    return merged_df.withColumn("n_shingles", estimate_distinct_count(col("sketch"), k))


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text. Text with fewer than ``shingle_words`` words is treated as a single shingle."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_words))
        )
        return when(size(words) > 0, hashes).otherwise(array())

    return _bottom_k(
        evaluate_once(
            regexp_extract_all(lower_ascii(text), lit(WORD_PATTERN), 0), hash_shingles
        ),
        k,
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches. The result is identical to sketching the union of their shingle sets."""
    return _bottom_k(concat(left, right), k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union sketch found in both inputs, or 1 if both are empty."""
    intersection = array_intersect(left, right)
    return evaluate_once(
        merge(left, right, k),
        lambda union: _size_ratio(
            array_intersect(union, intersection), union, lit(1.0)
        ),
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles contained in ``reference``. Return 1 if ``query`` is empty.

    A full sketch can only test membership for hashes up to its maximum. The result is null if ``query`` has no hashes
    in that range, which is likely when the reference text is more than ``k`` times as large.
    """

    def compute_containment(query_hashes: Column, ref_hashes: Column) -> Column:
        comparable_hashes = F.filter(
            query_hashes,
            lambda value: coalesce(value <= get(ref_hashes, k - 1), lit(True)),
        )
        return _size_ratio(
            array_intersect(query_hashes, ref_hashes),
            comparable_hashes,
            when(size(query_hashes) == 0, 1.0),
        )

    return evaluate_once(
        query,
        lambda query_hashes: evaluate_once(
            reference, lambda ref_hashes: compute_containment(query_hashes, ref_hashes)
        ),
    )


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the k-th smallest hash. Relative error is about ``1 / sqrt(k)``."""
    normalized_kth_hash = get(hashes, k - 1) / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1), normalized_kth_hash), size(hashes).cast("double")
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as 16 hex digits per hash, for data stores without array support."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(hex_string: Column) -> Column:
    """Deserialize a sketch produced by :func:`sketch_to_hex`."""
    return transform(
        regexp_extract_all(hex_string, lit(".{16}"), 0),
        lambda chunk: conv(chunk, 16, -10).cast("long"),
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(array_distinct(sort_array(hashes)), 1, k)


def _size_ratio(subset: Column, superset: Column, default: Column) -> Column:
    return coalesce(try_divide(size(subset), size(superset)), default)
