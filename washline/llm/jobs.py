"""Job entry points for the operators. Each takes a SparkSession and a data directory, and returns a DataFrame.

Job outputs also include digests, so that two runs or two copies of a corpus can be compared cheaply.
"""

from __future__ import annotations

import os
from os import PathLike, fspath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from washline.llm.fingerprints import fingerprint_documents
from washline.llm.frames import WHITESPACE_PATTERN
from washline.llm.html_text import extract_text
from washline.llm.licenses import scan_licenses
from washline.llm.mixing import MixtureConfig, plan_mixture
from washline.llm.near_dedup import group_near_duplicates
from washline.llm.packing import pack_documents
from washline.llm.phrase_dedup import remove_phrases
from washline.llm.quality import BASE_RULES, SIGNALS, judge_documents, measure
from washline.llm.secret_scan import PATTERNS, scan_secrets
from washline.llm.suffix_dedup import remove_repeats
from washline.session import configure, stored

MIXTURE = MixtureConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
VOCABULARY = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data: str | PathLike, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from the ``data`` directory, which can be on any file system Spark supports."""
    return configure(spark).read.parquet(f"{fspath(data).rstrip('/')}/{name}.parquet")


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the sequence packing vocabulary in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents_job(
    spark: SparkSession, data: str | PathLike, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences. Return one row per chunk, with a checksum of its token IDs."""
    chunks_df = pack_documents(
        read_table(spark, data), get_vocabulary_path(tokenizer_dir)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def scan_secrets_job(spark: SparkSession, data: str | PathLike) -> DataFrame:
    """Report each document's credentials as ``kind:start:end`` spans, without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("literal")).cast("long").alias("n_literal"),
    )


def scan_licenses_job(spark: SparkSession, data: str | PathLike) -> DataFrame:
    """Label each document with its licenses and count occurrences of the four most common license names."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrase_detections = F.filter(
        "detections", lambda detection: detection.tier == "phrase"
    )
    return scan_licenses(read_table(spark, data)).select(
        "doc_id",
        "n_words",
        size(phrase_detections).cast("long").alias("n_base"),
        array_min(phrase_detections.start).alias("first_word"),
        array_max(phrase_detections.start).alias("last_word"),
        format_labels(phrase_detections.label).alias("base_labels"),
        format_labels(concat(phrase_detections.label, "licenses")).alias("labels"),
        "score",
        array_join("licenses", ",").alias("standing_labels"),
    )


def fingerprint_documents_job(spark: SparkSession, data: str | PathLike) -> DataFrame:
    """Compute a sketch per document, so that pairwise overlap can be estimated later without the original text."""
    return fingerprint_documents(read_table(spark, data)).select(
        "doc_id", "sketch", "n_shingles"
    )


def extract_text_job(spark: SparkSession, data: str | PathLike) -> DataFrame:
    """Extract the title and visible text of each web page in the ``pages`` table."""
    extracted_df = extract_text(read_table(spark, data, "pages"))
    return extracted_df.select(
        "page_id", "url", "title", "text", length("text").cast("long").alias("n_chars")
    )


def remove_repeats_job(spark: SparkSession, data: str | PathLike) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and return the remaining text."""
    deduplicated_df = remove_repeats(read_table(spark, data).select("doc_id", "text"))
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_words",
        "n_repeated",
        "n_removed",
        "n_repeated > 0 AS has_repeat",
        "repeated",
        "removed",
        "text",
    )


def remove_phrases_job(spark: SparkSession, data: str | PathLike) -> DataFrame:
    """Remove all duplicated 35-word n-grams. Return each document's removed spans and a digest of the remaining text."""
    deduplicated_df = remove_phrases(read_table(spark, data).select("doc_id", "text"))
    digest = sha2(trim(regexp_replace("text", WHITESPACE_PATTERN, " ")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "removed"
    )


def plan_mixture_job(
    spark: SparkSession, data: str | PathLike, *, mixture: MixtureConfig = MIXTURE
) -> DataFrame:
    """Compute how many words each document contributes to the source mixture."""
    plan_df = plan_mixture(read_table(spark, data), mixture)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def group_near_duplicates_job(spark: SparkSession, data: str | PathLike) -> DataFrame:
    """Assign each document to a near-duplicate group and identify the document to keep in each group."""
    return group_near_duplicates(read_table(spark, data))


def evaluate_documents_job(spark: SparkSession, data: str | PathLike) -> DataFrame:
    """Report each document's quality signals, failed rules, source rejection status, and whether it is kept."""
    signals_df = stored(
        measure(read_table(spark, data).select("doc_id", "source", "text")).drop("text")
    )
    base_failed = exists("failed_rules", lambda rule: rule.isin(*BASE_RULES)).alias(
        "base_failed"
    )
    return judge_documents(signals_df).select(
        "doc_id",
        *SIGNALS[:5],
        base_failed,
        "kept",
        *SIGNALS[5:],
        "failed_rules",
        "host_rate",
        "host_rejected",
    )
