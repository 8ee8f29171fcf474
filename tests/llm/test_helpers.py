"""Tests that the array and ordering helpers match plain Python and that all operators follow package conventions."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)
from washline.llm.fingerprints import fingerprint_documents
from washline.llm.html_text import extract_text
from washline.llm.licenses import scan_licenses
from washline.llm.mixing import MixtureConfig, mix_sources
from washline.llm.near_dedup import drop_near_duplicates
from washline.llm.ordering import OrderedShards, with_prefix_sum
from washline.llm.phrase_dedup import remove_phrases
from washline.llm.quality import drop_low_quality, judge_documents, measure
from washline.llm.secret_scan import redact_secrets, scan_secrets
from washline.llm.suffix_dedup import remove_repeats
from washline.llm.words import WordIndex, window_hashes

PASSAGE_COLUMNS = "n_words n_repeated n_removed repeated removed"
QUALITY_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_upper n_lower failed_rules host_rate "
    "host_rejected kept"
)

# Operators that pass input columns through, each paired with the columns it adds or overwrites.
OPERATORS = {
    "scan_secrets": (scan_secrets, "secrets"),
    "redact_secrets": (redact_secrets, "n_secrets"),
    "scan_licenses": (scan_licenses, "n_words detections licenses score"),
    "fingerprint_documents": (fingerprint_documents, "sketch n_shingles"),
    "extract_text": (
        lambda docs: extract_text(docs.withColumnRenamed("text", "html")),
        "html title",
    ),
    "remove_repeats": (remove_repeats, PASSAGE_COLUMNS),
    "remove_phrases": (remove_phrases, PASSAGE_COLUMNS),
    "mix_sources": (lambda docs: mix_sources(docs, MixtureConfig([1])), "epoch"),
    "drop_near_duplicates": (drop_near_duplicates, ""),
    "judge_documents": (lambda docs: judge_documents(measure(docs)), QUALITY_COLUMNS),
    "drop_low_quality": (drop_low_quality, ""),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_extra_columns_and_handles_empty_input(spark, name):
    operator, output_columns = OPERATORS[name]
    docs = with_conflicting_columns(make_docs_df(spark, [(1, prose(1, 60))]))
    result_df = operator(docs)
    [row] = result_df.collect()
    assert sorted(result_df.columns) == sorted({*docs.columns, *output_columns.split()})
    assert {column for column in CONFLICTING_COLUMNS if row[column] != "mine"} == set(
        CONFLICTING_COLUMNS
    ) & set(output_columns.split())
    assert row.text == prose(1, 60)

    empty_df = operator(with_conflicting_columns(make_docs_df(spark, [])))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert redact_secrets(docs).first().text == "a\ufffdb"


@given(
    st.lists(
        st.binary(max_size=80) | st.text("ab \n\0", max_size=80).map(str.encode),
        max_size=6,
    )
)
def test_word_index_matches_bytes_split_and_hashes_by_content(texts):
    word_index = WordIndex(texts)
    words = [
        word_index.data[start:end]
        for start, end in zip(word_index.starts, word_index.ends)
    ]
    assert words == [word for text in texts for word in text.split()]
    assert word_index.counts().tolist() == [len(text.split()) for text in texts]
    for width in (1, 3):
        windows = list(zip(*(words[offset:] for offset in range(width))))
        hashes = window_hashes(word_index.hashes(), width).tolist()
        assert (
            len(set(windows))
            == len(set(hashes))
            == len(set(zip(windows, hashes, strict=True)))
        )


def test_long_word_hashes_depend_on_every_byte():
    words = [
        b"a" * i + b"b" + b"a" * (length - i - 1)
        for length in range(1, 42)
        for i in range(length)
    ]
    assert len(np.unique(WordIndex(words).hashes())) == len(words)


def test_prefix_sum_carries_across_ranges_of_large_group(spark):
    df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, id % 7, 99) AS part", "id", "id % 5 AS size"
    )
    actual = (
        with_prefix_sum(df, "size", ["id"], within=["part"]).orderBy("id").collect()
    )
    for group_key in {row.part for row in actual}:
        group_rows = [row for row in actual if row.part == group_key]
        assert [row.before for row in group_rows] == [
            0,
            *accumulate(row["size"] for row in group_rows),
        ][:-1]


def test_shards_are_ordered_by_id_and_evenly_sized(spark):
    docs = make_docs_df(
        spark, [(None, "x" * 9), *((2**60 + i, "x" * 9) for i in range(99))]
    )
    shards = OrderedShards.of(docs, 100)
    actual = (
        docs.withColumn("shard", shards.number())
        .orderBy(docs.doc_id.asc_nulls_last())
        .collect()
    )
    assert [row.shard for row in actual] == [i // 10 for i in range(100)]
