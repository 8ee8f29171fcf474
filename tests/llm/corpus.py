"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' output or intermediate columns, or need special handling such as quoting.
CONFLICTING_COLUMNS = (
    "key id node seed digest shard size draw epoch host row kept count score sketch secrets n_words spans words "
    "_spare0 _SPARE1 a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, n_words: int, vocab_size: int = 1_000_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples. The source defaults to ``web``."""
    return spark.createDataFrame([(*row, "web")[:3] for row in rows], SCHEMA).coalesce(
        3
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, extreme IDs, and duplicate IDs, texts and rows."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, "one", ""),
        (5, prose(5, 80), "a"),
        (5, prose(5, 80), "a"),
        (6, prose(6, 70), "b"),
        (6, prose(66, 70), "b"),
        (7, prose(6, 70), None),
        (None, prose(8, 60), "b"),
        (None, None, None),
        (-(2**63), "ünï\u00a0cödé 東京 🙂 \x00 İK " * 30, "é"),
        (2**63 - 2, prose(9, 60_000) + " " + "x" * 3000, "b"),
    ]
