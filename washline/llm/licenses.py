"""Detect license names and quoted license text, using built-in Spark functions only.

Running hundreds of regular expressions over every document would be slow. Instead, one set lookup per word finds the
rule keywords, and each rule is evaluated only on the context window around its keyword.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    call_function,
    coalesce,
    concat,
    concat_ws,
    exists,
    expr,
    flatten,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from washline.llm.frames import evaluate_once, lower_ascii, sanitize_text, expand_struct
from washline.llm.signatures import Signature, default_signatures

# Digits, lowercase ASCII letters and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Number of context words on each side of a rule's keyword.
MAX_CONTEXT_WORDS = 24


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Scan documents for licenses, adding ``n_words``, ``detections``, ``licenses`` and ``score``.

    ``detections`` lists every rule match with its ``label``, ``tier``, ``priority``, ``rule`` index, ``start`` and
    ``end`` (exclusive) word offsets, and ``suppressed`` flag. A match is suppressed by an overlapping match of higher
    priority, or by an enclosing match of equal priority; ties go to the earlier rule. For example, "CC BY-NC 4.0" is
    not also reported as "CC BY". ``licenses`` holds the sorted, distinct labels of the unsuppressed matches, and
    ``score`` is their highest priority divided by 100.

    Null or empty text has no words, no licenses and a score of 0. Rows are processed independently in linear time,
    without a shuffle; duplicate rows produce identical results.
    """
    rules_by_keyword = defaultdict(dict)
    for rule_index, rule in enumerate(signatures or default_signatures()):
        for keyword in rule.keywords:
            rules_by_keyword[keyword][rule_index] = rule

    def scan_words(words: Column) -> Column:
        detections = evaluate_once(
            _find_matches(words, rules_by_keyword), _mark_suppressed
        )
        return evaluate_once(
            detections, lambda matches: _build_summary(size(words), matches)
        )

    return expand_struct(
        docs,
        evaluate_once(
            regexp_extract_all(lower_ascii(sanitize_text()), lit(_WORD), 0), scan_words
        ),
    )


def _find_matches(
    words: Column, rules_by_keyword: Mapping[str, Mapping[int, Signature]]
) -> Column:
    """Return an array of rule matches for each keyword occurrence."""

    def find_keyword_positions(found_keywords: Column) -> Column:
        positions = transform(
            words, lambda word, pos: when(array_contains(found_keywords, word), pos)
        )
        return when(size(found_keywords) > 0, array_compact(positions)).otherwise(
            array()
        )

    def build_candidate(pos: Column) -> Column:
        left_context = F.slice(
            words,
            greatest(pos - MAX_CONTEXT_WORDS, lit(0)) + 1,
            least(pos, lit(MAX_CONTEXT_WORDS)),
        )
        context = concat_ws(
            " ",
            left_context,
            concat(lit("@"), words[pos]),
            F.slice(words, pos + 2, MAX_CONTEXT_WORDS),
        )
        return struct(
            pos.alias("at"), words[pos].alias("keyword"), context.alias("context")
        )

    def add_word_offsets(match: Column) -> Column:
        start = match.at - regexp_count(
            substring_index(match.matched, "@", 1), lit(" ")
        )
        end = start + regexp_count(match.matched, lit(" ")) + 1
        return (
            match.withField("start", start.cast("long"))
            .withField("end", end.cast("long"))
            .dropFields("at", "matched")
        )

    keywords = expr(f"array({', '.join(map(_to_sql_literal, rules_by_keyword))})")
    candidates = transform(
        evaluate_once(array_intersect(words, keywords), find_keyword_positions),
        build_candidate,
    )
    rule_results = call_function(
        "transform", candidates, expr(f"site -> {_build_match_sql(rules_by_keyword)}")
    )
    return transform(
        rule_results,
        lambda results: transform(
            F.filter(results, lambda result: result.matched != ""), add_word_offsets
        ),
    )


def _build_match_sql(rules_by_keyword: Mapping[str, Mapping[int, Signature]]) -> str:
    """Build SQL that evaluates the rules for ``site.keyword``. Each pattern is a literal, so it compiles once per task."""

    def build_rule_sql(rule_index: int, rule: Signature) -> str:
        whole_word_pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        return (
            f"struct(string({_to_sql_literal(rule.label)}) AS label, {_to_sql_literal(rule.tier)} AS tier, {rule.priority} AS priority,"
            f" {rule_index} AS rule, site.at AS at, regexp_extract(site.context, {_to_sql_literal(whole_word_pattern)}, 0) AS matched)"
        )

    branches = (
        f"WHEN {_to_sql_literal(keyword)} THEN array({', '.join(build_rule_sql(*item) for item in rules.items())})"
        for keyword, rules in rules_by_keyword.items()
    )
    return f"CASE site.keyword {' '.join(branches)} END"


def _mark_suppressed(matches: Column) -> Column:
    """Flatten the matches and flag the suppressed ones. Only matches from nearby keywords can overlap."""

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other.start < match.end) & (match.start < other.end)
        contains = (other.start <= match.start) & (match.end <= other.end)
        wins_tiebreak = (other.end - other.start > match.end - match.start) | (
            other.rule < match.rule
        )
        return overlaps & (
            other.priority > match.priority
        ) | contains & wins_tiebreak & (other.priority == match.priority)

    def add_suppressed_flag(keyword_matches: Column, neighbors: Column) -> Column:
        return transform(
            keyword_matches,
            lambda match: match.withField(
                "suppressed", exists(neighbors, lambda other: suppresses(other, match))
            ),
        )

    def resolve_overlaps(keyword_matches: Column, index: Column) -> Column:
        nearby_matches = F.slice(
            matches,
            greatest(index - 2 * MAX_CONTEXT_WORDS, lit(0)) + 1,
            4 * MAX_CONTEXT_WORDS + 1,
        )
        return evaluate_once(
            flatten(nearby_matches),
            lambda neighbors: add_suppressed_flag(keyword_matches, neighbors),
        )

    return flatten(transform(matches, resolve_overlaps))


def _build_summary(n_words: Column, detections: Column) -> Column:
    retained_detections = F.filter(
        detections,
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    return struct(
        n_words.cast("long").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(retained_detections.label)).alias("licenses"),
        coalesce(array_max(retained_detections.priority) / 100, lit(0.0)).alias(
            "score"
        ),
    )


def _to_sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
