"""Buyer rankings within each business, computed without sorting a whole business in a single task."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import (
    money_sql,
    alias_expressions,
    approx_quantiles_sql,
)
from washline.operators.purchases import lifetime_totals, purchase_stats, purchases
from washline.operators.running import KeyGrouping, earlier, later
from washline.operators.skew import lookup
from washline.session import checkpoint_to_storage
from washline.sources.inputs import InputSource, Inputs

SCORE_LEVELS = 5

# The measure for each score, signed so that higher is better.
_RFM_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "purchase_count",
    "m_score": "total_spent",
}

HEAVY_HITTER_SHARE = 0.01


def rfm_scores(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to 5 by the share of buyers who rank strictly lower.

    Instead of ranking buyers individually, derive four score thresholds per business and measure from the value
    counts and compare each buyer against them. Tied values therefore get the same score.
    """
    buyers = checkpoint_to_storage(lifetime_totals(sales, as_of))
    value_counts = (
        buyers.select(
            "cnpj",
            *alias_expressions(
                **{
                    score: money_sql(measure)
                    for score, measure in _RFM_MEASURES.items()
                }
            ),
        )
        .unpivot("cnpj", None, "score", "value")
        .groupBy("cnpj", "score", "value")
        .agg(*alias_expressions(n="count(*)"))
    )
    cumulative_counts = KeyGrouping.measure(value_counts, ["cnpj", "score"]).running(
        value_counts, ["value"], worse=earlier("sum", "n"), better=later("sum", "n")
    )
    levels = cumulative_counts.fillna(0, ["worse", "better"]).selectExpr(
        "cnpj",
        "score",
        "value",
        f"1 + {SCORE_LEVELS} * worse div (worse + n + better) AS level",
    )
    upper_levels = range(2, SCORE_LEVELS + 1)
    threshold_exprs = {
        f"{score}_{level}": f"min(value) FILTER (WHERE score = '{score}' AND level >= {level})"
        for score in _RFM_MEASURES
        for level in upper_levels
    }
    score_exprs = {
        score: " + ".join(
            [
                "1",
                *(f"IF({measure} >= {score}_{level}, 1, 0)" for level in upper_levels),
            ]
        )
        for score, measure in _RFM_MEASURES.items()
    }
    with_thresholds = lookup(
        buyers,
        levels.groupBy("cnpj").agg(*alias_expressions(**threshold_exprs)),
        ["cnpj"],
    )
    return with_thresholds.select(*buyers.columns, *alias_expressions(**score_exprs))


def spend_quantiles(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate quantiles of buyer purchase count and spend in the loyalty period, per business."""
    buyers = checkpoint_to_storage(
        purchase_stats(sales, as_of).select(
            "cnpj", "purchase_count", *alias_expressions(spent=money_sql("total_spent"))
        )
    )
    estimates = buyers.groupBy("cnpj").agg(
        *alias_expressions(
            counts=approx_quantiles_sql("purchase_count", 0.5, 0.9),
            spend=approx_quantiles_sql("double(spent)", 0.5, 0.9, 0.99),
        )
    )
    # The quantile sketch stores doubles, so map each estimate back to its exact decimal total.
    exact_spend_template = "min(spent) FILTER (WHERE double(spent) = spend[{}])"
    return (
        lookup(buyers, estimates, ["cnpj"])
        .groupBy("cnpj")
        .agg(
            *alias_expressions(
                n_buyers="count(*)",
                count_p50="max(counts[0])",
                count_p90="max(counts[1])",
                spend_p50=exact_spend_template.format(0),
                spend_p90=exact_spend_template.format(1),
                spend_p99=exact_spend_template.format(2),
            )
        )
    )


def heavy_hitter_cpfs(sales: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Return every buyer with at least ``share`` of a business's purchases, and none with less than half of that.

    A single pass builds a frequent-items sketch per business, so buyer rows are never shuffled. The sketch is sized
    for an error below ``0.25 * share``, and the threshold of ``0.75 * share`` leaves that margin on both sides.
    """
    top_k = round(2 / share)
    max_items_tracked = round(30 / share)
    return (
        purchases(sales)
        .groupBy("cnpj")
        .agg(
            *alias_expressions(
                business_purchases="count(*)",
                top=f"approx_top_k(cpf, {top_k}, {max_items_tracked})",
            )
        )
        .selectExpr("cnpj", "inline(top) AS (cpf, n_purchases)", "business_purchases")
        .filter(f"n_purchases >= {0.75 * share} * business_purchases")
    )


def rfm_scores_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles within the buyer's business, so small and large businesses can share one audience rule.
    Returns one row per buyer.
    """
    return rfm_scores(Inputs.of(spark, data).sales(), as_of)


def approx_spend_quantiles_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the distribution of buyer purchase count and spend for each business.

    Useful for choosing a loyalty threshold. Returns one row per business with approximate percentiles for the
    loyalty period.
    """
    return spend_quantiles(Inputs.of(spark, data).sales(), as_of)


def approx_heavy_cpfs_job(
    spark: SparkSession, data: InputSource, *, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Detect CPFs with too many purchases to belong to a single person.

    A placeholder CPF entered for every walk-in would top the loyalty list. Returns one row per buyer with
    approximately ``share`` or more of a business's purchases.
    """
    return heavy_hitter_cpfs(Inputs.of(spark, data).sales(), share)
