"""Tests that source mixing meets each source's word budget and samples deterministically."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from tests.compare import bag
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from washline.llm.jobs import MIXTURE, plan_mixture_job
from washline.llm.mixing import MixtureConfig, mix_sources, plan_mixture


def compute_expected_targets(rows):
    """Allocate the total word count by weights 5, 2, 1, iteratively redistributing any excess over three epochs."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while weights:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return sizes, targets


def check_plan(plan, rows, slack=0.5):
    sizes, targets = compute_expected_targets(rows)
    assert Counter((row.doc_id, row["size"]) for row in plan) == Counter(
        (doc[0], len(split_words(doc[1]))) for doc in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 3 * row["size"]
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan if row.source == source) - target)
            <= slack
        )


def make_skewed_rows():
    """Return rows with source sizes so skewed that capping one source pushes the next over its own cap."""
    doc_counts = {
        "a": 1,
        "b": 6,
        "c": 90,
        "Z": 3,
        "é": 9,
        "🙂": 2,
        "\uffff": 20,
        None: 4,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, prose(doc_id, 5 + doc_id % 40), source)
        for doc_id, source in enumerate(sources)
    ]


def test_sample_plan_meets_source_targets(spark, sample, sample_rows):
    check_plan(plan_mixture_job(spark, sample).collect(), sample_rows)


def test_excess_budget_is_redistributed_and_output_matches_plan(spark):
    rows = make_skewed_rows()
    plan = plan_mixture(make_docs_df(spark, rows), MIXTURE).collect()
    check_plan(plan, rows)
    sampled_word_counts = Counter()
    epochs_by_doc = defaultdict(list)
    for row in mix_sources(make_docs_df(spark, rows).repartition(5), MIXTURE).collect():
        assert rows[row.doc_id][1].startswith(row.text)
        sampled_word_counts[row.doc_id] += len(split_words(row.text))
        epochs_by_doc[row.doc_id].append(row.epoch)
    assert sampled_word_counts == {row.doc_id: row.taken for row in plan if row.taken}
    assert all(
        sorted(epochs) == list(range(len(epochs))) for epochs in epochs_by_doc.values()
    )


def test_handles_edge_case_rows(spark):
    check_plan(
        plan_mixture(
            with_conflicting_columns(make_docs_df(spark, make_edge_case_rows())),
            MIXTURE,
        ).collect(),
        make_edge_case_rows(),
        slack=1.5,
    )


def test_duplicate_rows_at_cutoff_split_remaining_budget(spark):
    mixed_df = mix_sources(
        make_docs_df(spark, [(1, " a  b\nc d")] * 3), MixtureConfig([1], share=0.5)
    )
    assert [row.text for row in mixed_df.collect()] == [" a  b"] * 3


def test_named_weights_exclude_unlisted_sources_and_seed_controls_sampling(spark):
    docs = make_docs_df(spark, make_skewed_rows())
    seed1_df, seed2_df = (
        plan_mixture(docs, MixtureConfig({"c": 3, None: 1}, share=0.1, seed=seed))
        for seed in (1, 2)
    )
    totals = dict(seed1_df.filter("taken > 0").groupBy("source").sum("taken").collect())
    assert totals.keys() == {"c", None} and abs(totals["c"] - 3 * totals[None]) <= 2
    assert bag(seed1_df) != bag(seed2_df)


def test_empty_input_and_null_text_sample_no_words(spark):
    assert plan_mixture(make_docs_df(spark, []), MIXTURE).collect() == []
    assert plan_mixture(make_docs_df(spark, [(1, None)]), MIXTURE).collect() == [
        (1, "web", 0, 0, 0.0, 0)
    ]
