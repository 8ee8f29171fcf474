"""Both passage deduplicators exactly match a brute-force sliding-window implementation."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import make_docs_df, make_edge_case_rows, prose, split_words
from washline.llm.jobs import remove_phrases_job, remove_repeats_job
from washline.llm.phrase_dedup import find_recurring_phrases, remove_phrases
from washline.llm.stretches import SamplingConfig, CandidateSegments
from washline.llm.suffix_dedup import remove_repeats


def find_repeats_brute_force(texts, length):
    """Return each text's words, its positions in any repeated window, and those in non-first occurrences."""
    words = [split_words(text) for text in texts]
    occurrences_by_window = defaultdict(list)
    for doc_id, doc_words in enumerate(words):
        for start in range(len(doc_words) - length + 1):
            occurrences_by_window[" ".join(doc_words[start : start + length])].append(
                (doc_id, start)
            )
    repeated = [set() for _ in texts]
    non_first = [set() for _ in texts]
    for occurrences in (
        occurrences
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    ):
        for rank, (doc_id, start) in enumerate(occurrences):
            for covered in (repeated, non_first)[: 1 + bool(rank)]:
                covered[doc_id].update(range(start, start + length))
    return list(zip(words, repeated, non_first))


def get_covered_positions(spans):
    return {position for span in spans for position in range(span.start, span.end)}


def remove_positions(words, positions):
    return [word for position, word in enumerate(words) if position not in positions]


def make_overlapping_texts():
    """Build texts from a small vocabulary so that passages overlap, nest, branch and repeat within a text."""
    rng = random.Random(3)
    base = prose(1, 300, 6).split()
    excerpts = (
        " ".join(base[start : start + rng.randrange(30)])
        for start in rng.choices(range(300), k=900)
    )
    mixed_texts = [
        f"{next(excerpts)} {prose(seed, 9)}\n{next(excerpts)}\t{next(excerpts)}"
        for seed in range(25)
    ]
    return [
        *mixed_texts,
        *(prose(seed, 120, 2) for seed in range(15)),
        "z " * 50,
        "y x " * 30,
    ]


@pytest.mark.parametrize(
    "sampling",
    [
        SamplingConfig(12, 3),
        SamplingConfig(12, 1, crowd=20),
        SamplingConfig(9, 8, crowd=1),
    ],
)
@pytest.mark.parametrize("operator", [remove_phrases, remove_repeats])
def test_overlapping_repeats_match_brute_force(spark, operator, sampling):
    texts = make_overlapping_texts()
    results = (
        operator(make_docs_df(spark, enumerate(texts)), sampling, shard_size=16)
        .orderBy("doc_id")
        .collect()
    )
    for row, (words, repeated, non_first) in zip(
        results, find_repeats_brute_force(texts, sampling.words), strict=True
    ):
        removed = repeated if operator is remove_phrases else non_first
        assert (
            get_covered_positions(row.repeated),
            get_covered_positions(row.removed),
        ) == (repeated, removed)
        assert (row.n_words, row.n_repeated, row.n_removed) == (
            len(words),
            len(repeated),
            len(removed),
        )
        assert split_words(row.text) == remove_positions(words, removed)


def test_removes_only_recurring_phrases_from_sample(spark, sample, sample_rows):
    results = remove_phrases_job(spark, sample).orderBy("doc_id").collect()
    assert 0 < sum(row.n_removed > 0 for row in results) < len(results) / 2
    for row, (words, repeated, _) in zip(
        results,
        find_repeats_brute_force([doc[1] for doc in sorted(sample_rows)], 35),
        strict=True,
    ):
        digest = hashlib.sha256(
            " ".join(remove_positions(words, repeated)).encode()
        ).hexdigest()
        assert (row.n_words, row.n_removed, row.kept_sha256) == (
            len(words),
            len(repeated),
            digest,
        )


def test_keeps_only_first_occurrences_in_sample(spark, sample, sample_rows):
    results = remove_repeats_job(spark, sample).orderBy("doc_id").collect()
    for row, (_, repeated, non_first) in zip(
        results,
        find_repeats_brute_force([doc[1] for doc in sorted(sample_rows)], 50),
        strict=True,
    ):
        assert (
            get_covered_positions(row.repeated),
            get_covered_positions(row.removed),
        ) == (repeated, non_first)


def test_removal_requires_min_length_and_preserves_remaining_whitespace(spark):
    long_enough = prose(1, 50)
    too_short = prose(2, 49)
    texts = [
        f"{long_enough} a {too_short}",
        f" b\n\n{long_enough.replace(' ', '  ')} c\td {too_short}\n",
        f"e\n{long_enough}\n",
    ]
    results = (
        remove_repeats(make_docs_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in results] == [texts[0], f" b\n\nc\td {too_short}\n", "e"]


@pytest.mark.parametrize(
    "operator, losses",
    [
        (remove_phrases, {(5, 80): 2, (6, 70): 1, (7, 70): 1}),
        (remove_repeats, {(7, 70): 1}),
    ],
)
def test_handles_edge_case_rows(spark, operator, losses):
    results = operator(make_docs_df(spark, make_edge_case_rows())).collect()
    assert Counter((row.doc_id, row.n_words) for row in results) == Counter(
        (doc[0], len(split_words(doc[1]))) for doc in make_edge_case_rows()
    )
    assert (
        Counter(
            (row.doc_id, row.n_removed)
            for row in results
            if row.n_removed and row.doc_id > 0
        )
        == losses
    )


def test_lists_recurring_phrases_with_counts(spark):
    texts = ["a b c d x", "y a b c d", "a b c d", "p q r s"]
    assert find_recurring_phrases(
        make_docs_df(spark, enumerate(texts)), SamplingConfig(4, 2)
    ).collect() == [("a b c d", 3)]


def test_passage_in_every_document_does_not_skew_shards(spark):
    docs_df = make_docs_df(
        spark,
        [
            (doc_id, f"{prose(doc_id, 20)} {prose(999, 12)} {prose(-doc_id - 999, 20)}")
            for doc_id in range(1, 400)
        ],
    )
    routes_df = (
        CandidateSegments.of(docs_df, SamplingConfig(10, 3, crowd=50))
        .occurrences.select("route", "digest")
        .distinct()
    )
    assert routes_df.groupBy("route").count().agg({"count": "max"}).first()[0] <= 50
