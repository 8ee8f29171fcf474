"""Tests that sketches are exact for short texts, approximate long texts closely, and merge losslessly."""

import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_docs_df, make_edge_case_rows, prose
from washline.llm import fingerprints as sketches
from washline.llm.fingerprints import fingerprint_documents, merge_sketches


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_metrics(spark, pairs):
    left, right = col("one"), col("other")
    sketches_df = spark.createDataFrame(pairs, "one string, other string").withColumns(
        {"one": sketches.sketch(left), "other": sketches.sketch(right)}
    )
    metrics = (
        sketches.estimate_jaccard(left, right),
        sketches.estimate_containment(left, right),
        sketches.estimate_distinct_count(left),
    )
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def compute_exact_metrics(left, right):
    left, right = shingles(left), shingles(right)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        (prose(seed, 3 + seed * 3, 2), prose(seed + 50, 40, 2)) for seed in range(15)
    ]
    assert estimate_metrics(spark, pairs) == [
        pytest.approx(compute_exact_metrics(*pair)) for pair in pairs
    ]


def test_estimates_are_unbiased_for_long_texts(spark):
    pairs = [
        (
            f"{prose(seed, 1500)} {prose(seed + 100, 50 * seed)}",
            f"{prose(seed + 200, 1000)} {prose(seed, 1500)}",
        )
        for seed in range(40)
    ]
    errors = [
        (estimated[0] - exact[0], estimated[1] - exact[1], estimated[2] / exact[2] - 1)
        for estimated, exact in zip(
            estimate_metrics(spark, pairs),
            (compute_exact_metrics(*pair) for pair in pairs),
        )
    ]
    for metric_errors in zip(*errors):
        assert (
            abs(sum(metric_errors)) / len(metric_errors) < 0.04
            and max(map(abs, metric_errors)) < 0.3
        )


def test_empty_texts_have_full_similarity_and_containment(spark):
    assert estimate_metrics(
        spark, [("", " "), ("", "a"), ("a", ""), ("A  b", "a b")]
    ) == [(1, 1, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = prose(1, 3000).split()
    chunks = [
        (start, " ".join(words[start : start + 304]), "book")
        for start in range(0, 3000, 300)
    ]
    sketches_df = fingerprint_documents(
        make_docs_df(spark, [*chunks, (1, " ".join(words), None), (2, "", "blank")])
    )
    merged = {
        row.source: row.sketch
        for row in merge_sketches(sketches_df, ["source"]).collect()
    }
    assert (
        merged["book"]
        == merged[None]
        == sketches_df.filter("doc_id = 1").first().sketch
    )
    assert len(merged["book"]) == sketches.SKETCH_SIZE and merged["blank"] == []


def test_edge_case_sketches_round_trip_through_hex_without_python_udf_or_shuffle(
    spark, capsys
):
    sketches_df = fingerprint_documents(make_docs_df(spark, make_edge_case_rows()))
    sketches_df.explain()
    assert not re.search("EvalPython|Arrow|Exchange", capsys.readouterr().out)
    actual = sketches_df.withColumn(
        "again", sketches.sketch_from_hex(sketches.sketch_to_hex(col("sketch")))
    ).collect()
    assert all(row.again == row.sketch == sorted(set(row.sketch)) for row in actual)
    assert [row.n_shingles for row in actual[:6]] == [0, 0, 0, 1, 76, 76] and actual[
        6
    ].sketch == actual[8].sketch
