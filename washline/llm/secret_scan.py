"""Detect and redact credentials in text so that a model does not memorize them.

Three regexes detect secrets by format. Other secrets are detected by data flow analysis: assignments are lexed,
constants are propagated between variables, and each literal is scored by the most sensitive variable it flows into.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from washline.llm.assignments import Assignment, parse_assignments
from washline.llm.frames import sanitize_text
from washline.llm.workers import Columns, with_computed_columns

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.A | re.I,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = (*PATTERNS, "literal")
MIN_SCORE = 0.5

# Sensitivity weights, matched against an identifier split into lowercase words. The first matching pattern applies.
_NAME_WEIGHTS = [
    (re.compile(pattern), weight)
    for pattern, weight in [
        (
            r" (name|file|path|dir|url|uri|endpoint|header|field|label|hint|prompt|message|error|type|id|env|var)$",
            0.0,
        ),
        (
            r" (length|len|size|count|limit|ttl|timeout|expiry|expires|regex|pattern|format|policy|version|class)$",
            0.0,
        ),
        (
            r"\b(public|publishable|bos|eos|pad|unk|sep|mask|page|cancellation) (key|token)\b",
            0.0,
        ),
        (r"password|passwd|passphrase|\b(pwd|pass|secret|senha)\b", 1.0),
        (
            r"\b(api|access|private|secret|signing|encryption|auth|master|account|client|license|ssh) ?key\b",
            0.95,
        ),
        (r"token\b|\bcredentials?\b", 0.85),
        (r"\b(auth|authorization|bearer|salt|pepper|dsn)\b", 0.7),
    ]
]
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(.)\1*|<.*>|\[.*\]|\{.*\}|%\(?\w*\)?s|null|none|nil|true|false|undefined|required|optional|(bearer|basic|token) ?"
    r"|password|secret|.*(change_?me|example|placeholder|redacted|your[_ -]|xxxx|\*\*\*|\.\.\.).*",
    re.IGNORECASE | re.DOTALL,
)
_SYNTAX = ("=", ":", "(", "<", "--", "ENV ", "ARG ", "setenv ", "#define ")
_SHORTEST, _LONG = 6, 16


class Secret(NamedTuple):
    """A detected secret's span in code points, end exclusive. ``target`` is the identifier that flagged a ``literal``.

    For regex detections the span covers the full match. An ``assign`` span starts at the identifier, ``value_offset``
    code points before the value.
    """

    kind: str
    start: int
    end: int
    target: str | None = None
    score: float = 1.0
    value_offset: int = 0

    @property
    def value_span(self) -> tuple[int, int]:
        """Start and end offsets of the credential value."""
        return self.start + self.value_offset, self.end


class _ValueFeatures(NamedTuple):
    """Features used to score a constant. Unlike the full string, they stay small under repeated concatenation."""

    length: int
    alphabet: frozenset[str]
    quoted: bool


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``secrets``, an array of each text's :class:`Secret` spans sorted by start offset, then by ``KINDS`` order.

    Regex matches are always reported and may overlap matches of another kind. A literal is reported if it scores at
    least ``min_score`` and no regex matched the same value span. Null or empty text yields an empty array. Rows are
    scanned independently without a shuffle, so duplicate rows get identical results.
    """
    fields = "kind: string, start: long, end: long, target: string, score: double, value_offset: long"
    return with_computed_columns(
        docs,
        partial(_scan_batch, min_score=min_score),
        f"secrets array<struct<{fields}>>",
        sanitize_text(),
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace the values that :func:`scan_secrets` detects in ``text`` with ``mask``, and add ``n_secrets``.

    Overlapping values are replaced by a single mask. No rows are dropped. Null text becomes an empty string.
    """
    redact = partial(_redact_batch, mask=mask, min_score=min_score)
    return with_computed_columns(
        docs, redact, "text string, n_secrets long", sanitize_text()
    )


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    """Return the secrets detected in a single text."""
    secrets = [
        Secret(kind, *match.span(), value_offset=match.start(group) - match.start())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    if any(marker in text for marker in _SYNTAX):
        seen_spans = {secret.value_span for secret in secrets}
        for secret in sorted(_score_literals(text), key=lambda secret: -secret.score):
            if secret.score >= min_score and secret.value_span not in seen_spans:
                seen_spans.add(secret.value_span)
                secrets.append(secret)
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _score_literals(text: str) -> Iterator[Secret]:
    """Compute each assignment's value features in a forward pass, then propagate scores back to the source literals."""
    features_by_assignment: dict[Assignment, _ValueFeatures] = {}
    best_scores: dict[Assignment, tuple[float, str]] = {}
    for assignment in parse_assignments(text):
        assignment.literals = [
            lit
            for lit in assignment.literals
            if not _PLACEHOLDER.fullmatch(text, lit.start, lit.end)
        ]
        parts = [
            _ValueFeatures(
                lit.end - lit.start, frozenset(text[lit.start : lit.end]), lit.quoted
            )
            for lit in assignment.literals
        ]
        parts += [features_by_assignment[source] for source in assignment.sources]
        features_by_assignment[assignment] = features = _ValueFeatures(
            min(sum(part.length for part in parts), _LONG),
            frozenset().union(*(part.alphabet for part in parts)),
            any(part.quoted for part in parts),
        )
        best_scores[assignment] = (
            _score_name(assignment.name) * _score_value(features),
            assignment.name,
        )
    for assignment in reversed(features_by_assignment):
        score, target = best_scores[assignment]
        for source in assignment.sources:
            best_scores[source] = max(best_scores[source], best_scores[assignment])
        yield from (
            Secret("literal", lit.start, lit.end, target, round(score, 3))
            for lit in assignment.literals
        )


def _score_name(name: str) -> float:
    words = " ".join(_NAME_WORD.findall(name)).lower()
    return next(
        (weight for pattern, weight in _NAME_WEIGHTS if pattern.search(words)), 0.0
    )


def _score_value(features: _ValueFeatures) -> float:
    """Score how credential-like a value is, rewarding length, character variety and quoting, and penalizing prose."""
    if features.length < _SHORTEST or len(features.alphabet) < 4:
        return 0.0
    char_classes = {
        (char.isalpha(), char.isdigit())
        for char in features.alphabet
        if not char.isspace()
    }
    is_sentence = " " in features.alphabet and (False, True) not in char_classes
    return (
        0.25
        + 0.15 * (len(char_classes) + features.quoted + (features.length >= _LONG))
        - 0.4 * is_sentence
    )


def _scan_batch(texts: Sequence[bytes], min_score: float) -> Columns:
    return {"secrets": [find_secrets(text.decode(), min_score) for text in texts]}


def _redact_batch(texts: Sequence[bytes], mask: str, min_score: float) -> Columns:
    redacted, counts = [], []
    for text in map(bytes.decode, texts):
        secrets, unmasked_parts, cursor = find_secrets(text, min_score), [], 0
        for start, end in sorted(secret.value_span for secret in secrets):
            if start >= cursor:
                unmasked_parts.append(text[cursor:start])
            cursor = max(cursor, end)
        redacted.append(mask.join([*unmasked_parts, text[cursor:]]))
        counts.append(len(secrets))
    return {"text": redacted, "n_secrets": counts}
