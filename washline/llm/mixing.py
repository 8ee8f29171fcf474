"""Mix sources to target weights, with exact word counts.

Each source gets a word budget and is repeated for as many full epochs as fit. To fill the remainder, its documents are
ordered pseudorandomly by hash and sampled up to the word at which their running total reaches the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)

from washline.llm.frames import (
    WORD_PATTERN,
    left_join_as_struct,
    doc_sort_key,
    get_unused_column_name,
    sanitize_text,
)
from washline.llm.ordering import with_prefix_sum
from washline.operators.skew import broadcast_if_small
from washline.session import configure, stored


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``share`` of all words, split by ``weights`` and capped at ``max_epochs`` per source.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a list that is cycled over
    the sources in code point order. Documents with a null source form one source, which sorts last. Any shortfall from
    a capped source is redistributed among the others by weight. Changing ``seed`` samples different documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "give at least one weight, and no negative weight, share or number of epochs"
            )


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many words the mixture samples from each row, without shuffling any text.

    Returns ``doc_id``, ``source``, the row's ``size`` in words, its source's ``source_size`` and ``target``, and the
    number of words ``taken``, including repeats. Per source, ``taken`` sums to the rounded target. A null or empty text
    has size 0 and contributes nothing. Rows with the same id and text are all counted; if the cutoff falls on them,
    they split the remaining budget equally, rounded down. The result does not depend on how ``docs`` is partitioned.
    """
    sizes = _compute_doc_sizes(docs, config)
    planned, cutoff = left_join_as_struct(
        sizes, _compute_cutoffs(sizes, config), source_key=col("source_key")
    )
    size = col("size")
    taken = cutoff.epochs * size + when(col("draw") < cutoff.draw, size).otherwise(
        _words_at_cutoff(col("draw"), cutoff)
    )
    source_columns = (cutoff[name].alias(name) for name in ("source_size", "target"))
    return planned.select(
        "doc_id", "source", "size", *source_columns, taken.alias("taken")
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build the mixture described by :func:`plan_mixture`, emitting each row once per ``epoch`` that samples it.

    Epochs are numbered from 0. In a source's last epoch, the ``text`` at the cutoff is truncated to the word budget.
    Texts without words are dropped. Only the per-source cutoffs are joined to the documents, so no text is shuffled
    unless there are millions of sources.
    """
    planned, cutoff = left_join_as_struct(
        docs,
        _compute_cutoffs(_compute_doc_sizes(docs, config), config),
        source_key=_source_key(),
    )
    cutoff_words = _words_at_cutoff(_sampling_hash(config), cutoff)
    n_epochs = cutoff.epochs + when(
        (_sampling_hash(config) < cutoff.draw) | (cutoff_words > 0), 1
    ).otherwise(0)
    epoch_col = get_unused_column_name(planned)
    sampled = planned.filter((n_epochs > 0) & sanitize_text().rlike(WORD_PATTERN))
    repeated = sampled.withColumn(epoch_col, explode(sequence(lit(0), n_epochs - 1)))

    spaced_words = regexp_extract_all(
        sanitize_text(), lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated = array_join(F.slice(spaced_words, 1, cutoff_words.cast("int")), "")
    text = when(
        (col(epoch_col) == cutoff.epochs) & (cutoff_words > 0), truncated
    ).otherwise(col("text"))
    return (
        repeated.withColumns({"text": text, "epoch": col(epoch_col)})
        .drop(cutoff)
        .drop(epoch_col)
    )


def _source_key() -> Column:
    """Hash the source to a fixed-width join key, so that the cutoff table has a known row size."""
    return xxhash64(col("source").cast("string"))


def _sampling_hash(config: MixtureConfig) -> Column:
    return xxhash64(lit(config.seed), doc_sort_key(), sanitize_text())


def _words_at_cutoff(sampling_hash: Column, cutoff: Column) -> Column:
    return when(sampling_hash == cutoff.draw, cutoff.words).otherwise(0)


def _compute_doc_sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    configure(docs.sparkSession)
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    keys = _source_key().alias("source_key"), _sampling_hash(config).alias("draw")
    return stored(
        docs.select("doc_id", col("source").cast("string"), *keys, size.alias("size"))
    )


def _compute_cutoffs(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's number of full ``epochs`` and the cutoff of its final partial epoch.

    The partial epoch ends after ``words`` words of the row whose sampling hash is ``draw``.
    """
    sources = stored(
        sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    )
    budget = least(
        F.round("target").cast("long"), floor(col("source_size") * config.max_epochs)
    )
    budgets = _with_targets(_with_weights(sources, config), config).withColumn(
        "budget", budget
    )
    budgets = stored(
        budgets.selectExpr(
            "source_key",
            "source_size",
            "target",
            "budget DIV greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS rest",
        )
    )
    sizes_by_hash = sizes.groupBy("source_key", "draw").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    cumulative = with_prefix_sum(sizes_by_hash, "size", ["draw"], within=["source_key"])
    boundary = cumulative.join(broadcast_if_small(budgets), "source_key").filter(
        "before < rest AND rest <= before + size"
    )
    cutoffs = boundary.selectExpr(
        "source_key", "draw", "(rest - before) DIV n_rows AS words"
    )
    return broadcast_if_small(stored(budgets.join(cutoffs, "source_key", "left")))


def _with_weights(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_rows = [
            (source, float(weight)) for source, weight in config.weights.items()
        ]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "given string, weight double"
        )
        return sources.join(weights_df, expr("source <=> given"), "left").fillna(
            {"weight": 0.0}
        )
    ranked = with_prefix_sum(
        sources.selectExpr("*", "source IS NULL AS last", "1L AS one"),
        "one",
        ["last", "source"],
    )
    weights = array(*(lit(float(weight)) for weight in config.weights))
    return stored(
        ranked.withColumn(
            "weight", weights[(col("before") % len(config.weights)).cast("int")]
        )
    )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the remainder."""
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            next_scale := (total * config.share - capped_words) / uncapped_weight
        ) <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale
