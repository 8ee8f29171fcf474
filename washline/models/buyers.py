"""Buyer lapse (churn) and spend predictions over a 90-day horizon.

The training jobs are backtests. They score at a cutoff 90 days before the run, so predictions can be compared with
actuals, and train at a cutoff another 90 days earlier, whose labels were complete by the scoring cutoff.
:func:`buyer_outlook_job` uses the saved models to forecast from the run date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, expr, lit, when

from washline.clock import DEFAULT_AS_OF, run_day
from washline.functions.columns import money_sql, alias_expressions
from washline.functions.dates import local_day
from washline.models.training import (
    DECIMALS,
    Features,
    LinearModel,
    evaluate_classifier,
    model_exists,
    model_path,
    save_models,
)
from washline.operators.purchases import INACTIVE_DAYS, purchases
from washline.schemas import BUYER_KEY
from washline.session import run_concurrently, checkpoint_to_storage
from washline.sources.inputs import InputSource
from washline.sources.workspace import Workspace

HORIZON_DAYS = INACTIVE_DAYS

# Purchase count in the last 90 days at which a buyer's recent spend and the model estimate are weighted equally.
_HALF_CREDIBLE_PURCHASES = 60

_BEHAVIOR_FEATURES = {
    "idle": f"least(idle_days, {2 * HORIZON_DAYS}) / {HORIZON_DAYS}",
    "log_idle": "ln(idle_days)",
    "log_tenure": "ln(tenure_days)",
    "log_visits": "ln(visits)",
    "log_recent_visits": "log1p(recent_visits)",
    "log_month_visits": "log1p(month_visits)",
    "log_momentum": "log1p(momentum)",
    "log_pace": f"log1p({HORIZON_DAYS} * visits / (tenure_days + 30))",
    "came_once": "visits = 1",
    "log_missed_visits": "log1p(idle_days * (visits - 1) / (tenure_days - idle_days + 1))",
}

LAPSE_FEATURES = Features({**_BEHAVIOR_FEATURES, "registered": "registered"})
SPEND_FEATURES = Features(
    {**_BEHAVIOR_FEATURES, "log_ticket": "log_ticket", "active": "recent_visits > 0"}
)
_SPEND_MODELS = ("spend_chance", "spend_amount")


def build_buyer_snapshots(sales: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build one row per ``cutoff`` and existing buyer, with features from prior days and labels from the next 90.

    A visit is a day with a purchase. The labels ``lapsed`` and ``actual_spend`` are the only columns that use data
    from the cutoff date onward.
    """
    in_horizon_sql = f"age BETWEEN {1 - HORIZON_DAYS} AND 0"
    return (
        purchases(sales)
        .groupBy(*BUYER_KEY, local_day("sold_at").alias("day"))
        .agg(*alias_expressions(n_purchases="count(*)", spent="sum(amount)"))
        .repartition(*BUYER_KEY)
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .selectExpr("*", "datediff(cutoff, day) AS age")
        .groupBy(*BUYER_KEY, "cutoff")
        .agg(
            *alias_expressions(
                idle_days="min(age) FILTER (WHERE age > 0)",
                tenure_days="max(age)",
                visits="count_if(age > 0)",
                recent_visits=f"count_if(age BETWEEN 1 AND {HORIZON_DAYS})",
                month_visits="count_if(age BETWEEN 1 AND 30)",
                momentum="sum(exp(-age / 60)) FILTER (WHERE age > 0)",
                log_ticket="avg(log1p(greatest(spent, 0))) FILTER (WHERE age > 0)",
                recent_purchases=f"sum(IF(age BETWEEN 1 AND {HORIZON_DAYS}, n_purchases, 0))",
                recent_spend=money_sql(
                    f"sum(spent) FILTER (WHERE age BETWEEN 1 AND {HORIZON_DAYS})"
                ),
                lapsed=f"count_if({in_horizon_sql}) = 0",
                actual_spend=money_sql(f"sum(spent) FILTER (WHERE {in_horizon_sql})"),
            )
        )
        .filter("visits > 0")
    )


def with_registration(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``registered``: whether a customer with the buyer's CPF registered before the row's ``cutoff``."""
    registrations = (
        customers.filter("cpf IS NOT NULL")
        .groupBy(*BUYER_KEY)
        .agg(*alias_expressions(registered_ts="min(registered_ts)"))
    )
    joined_df = buyers.join(registrations, BUYER_KEY, "left")
    return joined_df.withColumn(
        "registered", local_day("registered_ts") < col("cutoff")
    ).drop("registered_ts")


def build_active_buyer_snapshots(
    sales: DataFrame, customers: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Filter :func:`build_buyer_snapshots` to buyers active at the cutoff and add the ``registered`` flag."""
    return with_registration(
        build_buyer_snapshots(sales, cutoffs).filter("recent_visits > 0"), customers
    )


def predicted_spend(
    probability_model: LinearModel, amount_model: LinearModel
) -> Column:
    """Estimate spend as purchase probability times typical spend given a purchase, since most buyers spend nothing.

    The estimate is blended with the buyer's recent spend, whose credibility weight grows with their recent purchase
    count. A model of typical buyers cannot predict outliers such as a hotel or a shared point-of-sale CPF.
    """
    model_estimate = SPEND_FEATURES.probability(probability_model) * exp(
        SPEND_FEATURES.estimate(amount_model)
    )
    credibility = expr(
        f"pow(recent_purchases, 2) / (pow(recent_purchases, 2) + {_HALF_CREDIBLE_PURCHASES**2})"
    )
    return F.round(
        (1 - credibility) * model_estimate
        + credibility * expr("greatest(double(recent_spend), 0)"),
        DECIMALS,
    )


def evaluate_forecast(predictions: DataFrame) -> DataFrame:
    """Return one row with the forecast MAE, the MAE of a baseline that repeats the last 90 days, and spend totals."""
    return predictions.agg(
        *alias_expressions(
            n_rows="count(*)",
            mean_absolute_error="avg(abs(predicted_spend - actual_spend))",
            repeat_error="avg(abs(double(recent_spend) - actual_spend))",
            predicted_total="sum(predicted_spend)",
            actual_total="sum(actual_spend)",
        )
    )


def score_buyers(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Score every buyer with the saved models for the 90 days starting on the run date.

    ``lapse_probability`` is the probability of no purchase. The lapse model is trained only on active buyers, so
    inactive buyers fall back to the spend model. ``spend_at_risk`` ranks buyers by retention value: it is the lapse
    probability times their visits in the last 90 days times their typical spend per visit.
    """
    paths = (model_path(workspace, name) for name in ("lapse", *_SPEND_MODELS))
    lapse_model, probability_model, amount_model = map(
        GeneralizedLinearRegressionModel.load, paths
    )
    buyers = with_registration(
        build_buyer_snapshots(workspace.inputs.sales(), [run_day(as_of)]),
        workspace.inputs.customers(),
    )
    is_active = col("recent_visits") > 0
    lapse_probability = when(
        is_active, LAPSE_FEATURES.probability(lapse_model)
    ).otherwise(1 - SPEND_FEATURES.probability(probability_model))
    return buyers.select(
        *BUYER_KEY,
        "idle_days",
        lapse_probability.alias("lapse_probability"),
        predicted_spend(probability_model, amount_model).alias("predicted_spend"),
        F.round(lapse_probability * expr("recent_visits * expm1(log_ticket)"), 2).alias(
            "spend_at_risk"
        ),
    )


def lapse_model_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train and backtest a churn model that predicts which active buyers will lapse.

    Saves the ``lapse`` model and its evaluation report. Returns one row per buyer who was active 90 days ago, with the
    ``probability`` predicted at that cutoff and whether they have ``lapsed`` since.
    """
    workspace = Workspace.at(spark, data, out_dir)
    train_cutoff, test_cutoff = cutoffs = _get_cutoff_dates(as_of)
    buyers = checkpoint_to_storage(
        build_active_buyer_snapshots(
            workspace.inputs.sales(), workspace.inputs.customers(), cutoffs
        )
    )
    model = LAPSE_FEATURES.fit_logistic(
        buyers.filter(col("cutoff") == train_cutoff), "lapsed"
    )
    predictions = buyers.filter(col("cutoff") == test_cutoff).withColumn(
        "probability", LAPSE_FEATURES.probability(model)
    )
    save_models(
        workspace,
        "lapse_model",
        evaluate_classifier(predictions, "lapsed"),
        lapse=model,
    )
    return predictions.select(*BUYER_KEY, "lapsed", "probability")


def spend_forecast_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train and backtest a forecast of each buyer's quarterly spend.

    Saves the ``spend_chance`` and ``spend_amount`` models and their evaluation report. Returns one row per buyer who
    existed 90 days ago, with the spend predicted at that cutoff and the actual spend.
    """
    workspace = Workspace.at(spark, data, out_dir)
    train_cutoff, test_cutoff = cutoffs = _get_cutoff_dates(as_of)
    buyers = checkpoint_to_storage(
        build_buyer_snapshots(workspace.inputs.sales(), cutoffs)
    )
    train_df = buyers.filter(col("cutoff") == train_cutoff)
    probability_model, amount_model = run_concurrently(
        spark,
        lambda: SPEND_FEATURES.fit_logistic(train_df, "actual_spend > 0"),
        lambda: SPEND_FEATURES.fit_linear(
            train_df.filter("actual_spend > 0"), "ln(actual_spend)"
        ),
    )
    predictions = buyers.filter(col("cutoff") == test_cutoff).withColumn(
        "predicted_spend", predicted_spend(probability_model, amount_model)
    )
    save_models(
        workspace,
        "spend_forecast",
        evaluate_forecast(predictions),
        spend_chance=probability_model,
        spend_amount=amount_model,
    )
    return predictions.select(*BUYER_KEY, "actual_spend", "predicted_spend")


def buyer_outlook_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Score buyers for lapse risk and expected spend as of the run date, training any missing models first."""
    workspace = Workspace.at(spark, data, out_dir)
    models_by_job = {lapse_model_job: ["lapse"], spend_forecast_job: _SPEND_MODELS}
    pending_jobs = [
        job
        for job, model_names in models_by_job.items()
        if not all(model_exists(workspace, name) for name in model_names)
    ]
    run_concurrently(
        spark,
        *(
            partial(job, spark, data, out_dir=workspace.folder.path, as_of=as_of)
            for job in pending_jobs
        ),
    )
    return score_buyers(workspace, as_of)


def _get_cutoff_dates(as_of: datetime) -> tuple[date, date]:
    return run_day(as_of, -2 * HORIZON_DAYS), run_day(as_of, -HORIZON_DAYS)
