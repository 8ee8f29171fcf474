"""Finding the library's jobs, and the plain SQL that states what they return.

A job is a function named ``<name>_job`` that takes a session and the folder of the input tables, and returns a
DataFrame. Where SQL can say what it returns, ``sql/<name>.sql`` beside its module does, in DuckDB's dialect and with
no regard for speed. A statement draws on the shared terms in ``washline/sql``, and on other jobs' statements, by
naming them in a ``-- uses:`` line.
"""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "streaming", "reports", "quality", "models")


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name."""
    found = {}
    for package in (
        importlib.import_module(f"washline.{name}") for name in JOB_PACKAGES
    ):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(info.name))
            found.update(
                {
                    name.removesuffix("_job"): job
                    for name, job in members.items()
                    if name.endswith("_job")
                }
            )
    return found


def get_job_sql(name: str) -> str | None:
    """The SQL for a job with its default options, over views named after the input tables; ``None`` if it has none."""
    source = _get_sql_file(name)
    return with_ctes(source.read_text(encoding="utf-8")) if source.is_file() else None


def with_ctes(query: str) -> str:
    """A query together with the definitions of everything that it uses."""
    terms: dict[str, str] = {}
    _collect_ctes(query, terms)
    definitions = ",\n".join(
        f"{term} AS (\n{text})" for term, text in {**terms, "result": query}.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"


def get_all_job_sql() -> dict[str, str]:
    """The SQL of every job that has any."""
    return {name: sql for name in jobs() if (sql := get_job_sql(name)) is not None}


def _get_sql_file(name: str) -> Traversable:
    package = (
        jobs()[name].__module__.rpartition(".")[0] if name in jobs() else "washline"
    )
    return files(package) / "sql" / f"{name}.sql"


def _collect_ctes(sql: str, terms: dict[str, str]) -> None:
    """Add the shared terms that ``sql`` uses, each after those that it uses in turn."""
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for term in line.split(", "):
            if term not in terms:
                text = _get_sql_file(term).read_text(encoding="utf-8")
                _collect_ctes(text, terms)
                terms[term] = text
