"""Tests that the scanner detects the licenses a text grants and matches a brute-force scan with every rule."""

import re

import pytest

from tests.llm.corpus import make_docs_df, lower_ascii, make_edge_case_rows
from washline.llm.jobs import scan_licenses_job
from washline.llm.licenses import scan_licenses
from washline.llm.signatures import Signature, default_signatures, parse_signatures

CASES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Photo: CC BY, text: CC-BY-SA 3.0": ["cc-by", "cc-by-sa-3.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 "
    "of the License, or (at your option) any later version.": ["gpl-3.0-or-later"],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "Dual: GPLv3 or the 3-clause BSD license": ["bsd-3-clause", "gpl-3.0"],
    "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software": [
        "mit"
    ],
    "© 2020 Exemple. Tous droits réservés.": ["proprietary"],
    "This is not licensed under the MIT License.": [],
    "It is GPL-compatible.": [],
    "Er kam mit dem Apache-Hubschrauber; a driving license; submit license; éapache license": [],
}
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def match_rules_brute_force(text):
    """Find all matches with no prefilter or window limit, then compare them pairwise to flag suppressed matches."""
    words, matches = split_words(text), []
    for i in range(len(words)):
        marked_text = " ".join([*words[:i], f"@{words[i]}", *words[i + 1 :]])
        for rule_index, rule in enumerate(default_signatures()):
            if match := re.search(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", marked_text):
                start = marked_text.count(" ", 0, match.start())
                matches.append(
                    (rule_index, start, start + match[0].count(" ") + 1, rule.priority)
                )
    return sorted(
        (
            rule,
            start,
            end,
            any(
                takes_precedence(other, (rule, start, end, priority))
                for other in matches
            ),
        )
        for rule, start, end, priority in matches
    )


def takes_precedence(other, match):
    other_span, match_span = (set(range(m[1], m[2])) for m in (other, match))
    if other[3] != match[3]:
        return other[3] > match[3] and bool(other_span & match_span)
    return other_span > match_span or other_span == match_span and other[0] < match[0]


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in scan_licenses(
            make_docs_df(spark, enumerate([*CASES, "\n".join(CASES)]))
        ).collect()
    }


@pytest.mark.parametrize("text", CASES)
def test_detects_expected_licenses(scanned, text):
    assert scanned[text].licenses == CASES[text]
    assert (0 < scanned[text].score <= 1) == bool(CASES[text])


def test_keyword_prefilter_does_not_drop_matches(scanned):
    for text, row in scanned.items():
        assert sorted(
            (match.rule, match.start, match.end, match.suppressed)
            for match in row.detections
        ) == match_rules_brute_force(text)


def test_spark_can_compile_every_rule(spark):
    keywords = {keyword for rule in default_signatures() for keyword in rule.keywords}
    assert len(default_signatures()) > 250
    assert scan_licenses(
        make_docs_df(spark, [(1, " ".join(keywords))])
    ).first().n_words == len(keywords)


def test_applies_and_validates_custom_rules(spark):
    rules = parse_signatures("[house 70]\nfirst  house @rules\nsecond @house rules")
    assert scan_licenses(
        make_docs_df(spark, [(1, "House rules!")]), rules
    ).first().licenses == ["first"]
    with pytest.raises(ValueError, match="keyword"):
        Signature("none", "house", 70, "house rules")


def test_handles_edge_case_rows_and_repeated_notices(spark):
    *edge_case_rows, notices_row = scan_licenses(
        make_docs_df(spark, [*make_edge_case_rows(), (99, "cc by " * 5000)])
    ).collect()
    assert [(row.n_words, row.licenses, row.score) for row in edge_case_rows] == [
        (len(split_words(doc[1])), [], 0) for doc in make_edge_case_rows()
    ]
    assert [match.start for match in notices_row.detections] == list(
        range(0, 10_000, 2)
    )


def test_counts_common_licenses_in_sample_without_python_udf_or_shuffle(
    spark, sample, sample_rows, capsys
):
    result_df = scan_licenses_job(spark, sample)
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert any(row.n_base for row in rows_by_id.values())
    for doc_id, text, _ in sample_rows:
        words, row = split_words(text), rows_by_id[doc_id]
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
