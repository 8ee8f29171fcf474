"""Tests that MinHash finds the same connected components as a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    make_docs_df,
    lower_ascii,
    make_edge_case_rows,
    prose,
    split_words,
)
from washline.llm.jobs import group_near_duplicates_job
from washline.llm.minhash import compute_shingle_sets, compute_signatures
from washline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def cluster_brute_force(rows):
    """Return each document's ID, shingle count, component ID (the lowest connected ID) and keep flag."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text, *_ in rows:
        words = split_words(lower_ascii(text))
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left, right), n_shared in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * n_shared
            >= 75 * (len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared)
            and components[left] is not components[right]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingle_sets
    )


def mutate_words(words, rng, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(2)}"
    return words


def make_adversarial_rows():
    """Return near-threshold variants without their original, a chain of edits, and texts sharing only boilerplate."""
    rng = random.Random(5)
    texts = [
        mutate_words(prose(1, 100).split(), rng, rng.randrange(1, 6))
        for _ in range(120)
    ]
    texts.append(prose(2, 80).split())
    for _ in range(25):
        texts.append(mutate_words(texts[-1], rng, 2))
    texts += [f"{prose(3, 70)} {prose(seed, 35)}".split() for seed in range(10, 70)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_sample_components_match_brute_force(spark, sample, sample_rows):
    actual = sorted(group_near_duplicates_job(spark, sample).collect())
    assert actual == cluster_brute_force(sample_rows) and not all(
        row.kept for row in actual
    )


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(block_shingles=500)]
)
def test_adversarial_components_match_brute_force(spark, likeness):
    assert sorted(
        group_near_duplicates(
            make_docs_df(spark, make_adversarial_rows()), likeness
        ).collect()
    ) == cluster_brute_force(make_adversarial_rows())


def test_threshold_is_inclusive_and_short_texts_require_full_match(spark):
    at_threshold = prose(1, 104).split()
    below_threshold = prose(2, 105).split()
    texts = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:79],
        ["A", "b"],
        ["a\n", "B"],
        ["a", "b", "c"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    actual = (
        group_near_duplicates(make_docs_df(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10]


@pytest.mark.parametrize("words", [8, 40, 2000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(words):
    texts = [
        prose(seed, n_words).encode()
        for seed in range(200)
        for n_words in (words + 4, words // 2 + 4)
    ]
    signatures = compute_signatures(compute_shingle_sets(texts, 5), 200)
    assert signatures.all() and np.mean(
        signatures[0::2] == signatures[1::2]
    ) == pytest.approx(0.5, abs=0.02)


def test_deduplicates_edge_case_rows_with_single_text_shuffle(spark, settings, capsys):
    docs = make_docs_df(spark, make_edge_case_rows())
    actual = group_near_duplicates(docs).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert [(row.doc_id, row.component_id) for row in actual if not row.kept] == [
        (7, 6)
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs)
        deduplicated_df.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        {row for row in make_edge_case_rows() if row[0] != 7}
    )
