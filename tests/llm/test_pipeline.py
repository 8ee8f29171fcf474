"""Each pipeline stage's output feeds the next, and an interrupted run resumes where it stopped."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import bag, read_latest_output, values
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from washline.llm.__main__ import main

# Fake credential for testing.
CREDENTIAL = "0a1b" * 10


def write_corpus(spark, data_dir, rows):
    docs_df = with_conflicting_columns(make_docs_df(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    return docs_df


def test_each_stage_reads_previous_stage_output(
    spark, tmp_path, out, tokenizers, monkeypatch
):
    rows = [(doc_id, prose(doc_id, 100), "ab"[doc_id % 2]) for doc_id in range(10, 30)]
    rows += [
        (30, "spam " * 100, "a"),
        (31, prose(10, 99), "b"),
        (32, f'{prose(32, 98)} token="{CREDENTIAL}"', "a"),
    ]
    docs_df = write_corpus(spark, tmp_path, rows)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corpus_pipeline, "mix_sources", lambda *_: 1 / 0)
        corpus_pipeline.run(spark, str(tmp_path), out_dir=out)
    monkeypatch.setattr(corpus_pipeline, "drop_low_quality", None)
    chunks_df = corpus_pipeline.run(spark, str(tmp_path), out_dir=out)

    filtered_df, deduped_df, redacted_df, mixed_df = (
        read_latest_output(spark, out, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        filtered_df.dtypes
        == deduped_df.dtypes
        == redacted_df.dtypes
        == mixed_df.dtypes
        == docs_df.dtypes
    )
    assert values(filtered_df, "doc_id") == [*range(10, 30), 31, 32]
    assert (
        values(deduped_df, "doc_id")
        == values(redacted_df, "doc_id")
        == [*range(10, 30), 32]
    )
    assert redacted_df.filter("doc_id = 32").first().text.endswith('token="[SECRET]"')
    word_counts = Counter()
    for row in mixed_df.collect():
        assert (
            row.n_chars == len(row.text)
            and CREDENTIAL not in row.text
            and row.epoch == "mine"
        )
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"a": round(2099 * 5 / 7), "b": round(2099 * 2 / 7)}
    assert bag(chunks_df.filter("start = 0"), "doc_id") == bag(mixed_df, "doc_id")


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_tables(spark, tmp_path, out, tokenizers, rows):
    write_corpus(spark, tmp_path, rows)
    chunks_df = corpus_pipeline.run(spark, str(tmp_path), out_dir=out)
    assert values(read_latest_output(spark, out, "secrets"), "doc_id") == (
        [None, 5, 6, 6, 2**63 - 2] if rows else []
    )
    assert bag(chunks_df.filter("start = 0"), "doc_id") == bag(
        read_latest_output(spark, out, "mixing"), "doc_id"
    )


def test_job_runs_from_cli(spark, tmp_path, out):
    write_corpus(spark, tmp_path, [(1, f"token={CREDENTIAL}")])
    main(["scan_secrets", "--data", str(tmp_path), "--save", out])
    assert values(spark.read.parquet(out), "spans") == ["assign:0:46,hex:6:46"]
