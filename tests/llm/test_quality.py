"""Quality signals match their definitions, and hosts are rejected only with sufficient evidence."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_docs_df, make_edge_case_rows, prose, split_words
from washline.llm.jobs import evaluate_documents_job
from washline.llm.quality import (
    SIGNALS,
    drop_low_quality,
    fit_prior,
    judge_documents,
    evaluate_hosts,
    measure,
)


def compute_expected_signals(text):
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = list(zip(*(words[offset:] for offset in range(8))))
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def site(name, n_good, n_bad):
    return [
        (doc_id, prose(doc_id, 30 if doc_id < n_good else 3), name)
        for doc_id in range(n_good + n_bad)
    ]


def test_signals_for_edge_case_and_repetitive_texts(spark):
    rows = [
        *make_edge_case_rows(),
        *((seed, prose(seed, 60, 2).replace("w1 w1 ", "#\n")) for seed in range(30)),
        (0, "a\r\na\n \n \na"),
    ]
    results = measure(make_docs_df(spark, rows)).select(*SIGNALS[:5]).collect()
    assert [tuple(row) for row in results] == [
        compute_expected_signals(row[1]) for row in rows
    ]


def test_quality_rule_thresholds(spark):
    cases = [
        (prose(1, 20), []),
        (prose(1, 19), ["too_short"]),
        (f"{prose(1, 9)} {prose(2, 42)} {prose(1, 9)}", []),
        (f"{prose(1, 9)} {prose(2, 41)} {prose(1, 9)}", ["repeated_words"]),
        ("menu\n" * 5 + prose(1, 30), ["repeated_lines"]),
        (prose(1, 30).replace(" ", "$ "), ["symbols"]),
        (prose(1, 30).replace("w", "w" * 20), ["odd_word_length"]),
        (prose(1, 30).replace("w", "LOUD"), ["shouting"]),
    ]
    results = measure(
        make_docs_df(spark, enumerate(text for text, _ in cases))
    ).collect()
    assert [row.failed_rules for row in results] == [rules for _, rules in cases]


def test_keeps_high_quality_and_drops_low_quality_sample_documents(
    spark, sample, sample_rows
):
    results_by_id = {
        row.doc_id: row for row in evaluate_documents_job(spark, sample).collect()
    }
    for doc_id, text, _ in sample_rows:
        row, signals = results_by_id[doc_id], compute_expected_signals(text)
        assert row[1:6] == signals and row.base_failed == (
            signals[0] < 20 or 100 * signals[4] > 30 * signals[0]
        )
        assert not (row.base_failed and row.kept)
    labels = [
        label
        for label in pq.read_table(sample / "labels.parquet").to_pylist()
        if not results_by_id[label["doc_id"]].base_failed
    ]
    outcomes = Counter(
        (label["quality"], results_by_id[label["doc_id"]].kept) for label in labels
    )
    assert outcomes[1, False] == 0 and outcomes[0, False] > 4 * outcomes[0, True]


def test_rejects_low_quality_host_only_with_enough_documents(spark):
    rows = [row for i in range(30) for row in site(f"good{i}.example", 18, i % 3)]
    rows += site("HTTPS://www.Spam.example:8080/a?b", 10, 30) + site(
        "spam.example/other", 10, 10
    )
    rows += site("tiny.example", 1, 2) + site(None, 1, 9)
    hosts = {
        row.host: row
        for row in evaluate_hosts(measure(make_docs_df(spark, rows))).collect()
    }
    assert [host for host, row in hosts.items() if row.rejected] == ["spam.example"]
    assert (hosts["spam.example"].n_docs, hosts["spam.example"].too_short) == (60, 40)
    assert (
        hosts["tiny.example"].shrunk_rate
        < 0.5
        < hosts["spam.example"].shrunk_rate
        < 2 / 3
    )
    retained_counts = Counter(
        row.source for row in drop_low_quality(make_docs_df(spark, rows)).collect()
    )
    assert retained_counts == {
        **{f"good{i}.example": 18 for i in range(30)},
        "tiny.example": 1,
        None: 1,
    }


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(1)
    hosts = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(2, 8)))
        for n_docs in rng.choices([2, 10, 500], k=4000)
    ]
    prior = fit_prior(spark.createDataFrame(hosts, "n_docs long, n_failed long"))
    assert prior == pytest.approx((0.2, 10), rel=0.15)


def test_classifies_all_edge_case_rows(spark):
    results = judge_documents(
        measure(make_docs_df(spark, make_edge_case_rows()))
    ).collect()
    assert len(results) == len(make_edge_case_rows())
    assert Counter(row.doc_id for row in results if row.kept) == {
        5: 2,
        6: 2,
        7: 1,
        None: 1,
        2**63 - 2: 1,
    }
