"""Response and uplift models: conversion within a week of a message, and the message's incremental effect on it."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from washline.clock import DEFAULT_AS_OF, day_start, run_day
from washline.functions.columns import alias_expressions
from washline.functions.dates import add_hours
from washline.models.training import (
    Features,
    LinearModel,
    evaluate_classifier,
    save_models,
)
from washline.operators.accounts import for_campaigns
from washline.operators.contacts import customer_identities
from washline.operators.messages import (
    RESPONSE_HOURS,
    buyer_sends,
    in_response_window,
    project_sends,
)
from washline.operators.purchases import INACTIVE_DAYS, purchases
from washline.operators.running import as_of_join, earlier, next_value
from washline.operators.skew import lookup
from washline.plans.campaigns import names
from washline.schemas import BUYER_KEY, CUSTOMER_KEY, SEND_KEY
from washline.session import run_concurrently, checkpoint_to_storage
from washline.sources.inputs import InputSource, Inputs
from washline.sources.workspace import Workspace

# Sends from the last 59 days are held out for evaluation, provided their response window has closed.
HOLDOUT_DAYS = 59
_RESPONSE_WINDOW = timedelta(hours=RESPONSE_HOURS)

# Exponential decay time constant: a purchase's weight in momentum falls by a factor of e over this many days.
_MOMENTUM_DAYS = 45

# Sends are compared with unmessaged control observations, sampled once per customer per interval of this many days.
CONTROL_DAYS = 45

# Minimum increase in purchase probability for a customer to count as persuadable.
MIN_UPLIFT = 0.05

_ENGAGEMENT_FEATURES = {
    "never_bought": "n_purchases = 0",
    "log_purchases": "log1p(n_purchases)",
    "log_momentum": "log1p(momentum)",
    "log_idle": "log1p(idle_days)",
    "lapsed": f"idle_days >= {INACTIVE_DAYS}",
    "log_tenure": "log1p(tenure_days)",
}
RESPONSE_FEATURES = Features(
    {**_ENGAGEMENT_FEATURES, **{name: f"campaign_type = '{name}'" for name in names()}}
)

_CUSTOMER_FEATURES = {
    **_ENGAGEMENT_FEATURES,
    "just_registered": "registered_days < 7",
    "log_registered": "log1p(registered_days)",
}
UPLIFT_FEATURES = Features(
    {
        **_CUSTOMER_FEATURES,
        "messaged": "messaged",
        **{
            f"messaged_by_{name}": f"messaged AND campaign_type = '{name}'"
            for name in names()
        },
        **{
            f"messaged_{name}": f"IF(messaged, double({sql}), 0)"
            for name, sql in _ENGAGEMENT_FEATURES.items()
        },
    }
)


def with_engagement(
    observations: DataFrame, sales: DataFrame, as_of: datetime
) -> DataFrame:
    """Add purchase history features as of each row's ``sent_at``, and the ``converted`` label for the next week."""

    def decay_exponent_sql(column: str) -> str:
        return f"(unix_seconds({column}) - {int(as_of.timestamp())}) / {_MOMENTUM_DAYS * 86400}"

    joined_df = as_of_join(
        observations,
        purchases(sales),
        BUYER_KEY,
        ("sent_at", "sold_at"),
        ties="earlier",
        count=earlier("sum", "1L"),
        weight=earlier("sum", f"exp({decay_exponent_sql('sold_at')})"),
        first_purchase=earlier("min", "sold_at"),
        last_purchase=earlier("max", "sold_at"),
        next_purchase=next_value("sold_at"),
    )
    return joined_df.withColumn(
        "in_time", in_response_window("next_purchase", "sent_at")
    ).selectExpr(
        *observations.columns,
        "coalesce(count, 0) AS n_purchases",
        f"try_divide(weight, exp({decay_exponent_sql('sent_at')})) AS momentum",
        f"{_days_before_send('last_purchase')} AS idle_days",
        f"{_days_before_send('first_purchase')} AS tenure_days",
        "in_time IS TRUE AS converted",
    )


def build_uplift_observations(
    inputs: Inputs,
    as_of: datetime,
    days: int | None = None,
    control_days: int = CONTROL_DAYS,
) -> DataFrame:
    """Build treatment, control and scoring observations, each representing a customer at a ``sent_at`` timestamp.

    ``messaged`` is true for treatment rows: sends whose response window has closed, optionally limited to the last
    ``days`` days, excluding those that failed and were never delivered. It is false for control rows: hash-sampled
    timestamps from the same period at which the customer was registered and had no send within a week on either side.
    It is null for scoring rows: one per customer at ``as_of``.
    """
    send_cutoff = as_of - _RESPONSE_WINDOW
    eligible_history = inputs.history().filter(
        isnotnull("customer_id") & (col("sent_at") <= send_cutoff)
    )
    if days is not None:
        eligible_history = eligible_history.filter(
            col("sent_at") >= send_cutoff - timedelta(days=days)
        )
    failed_sql = "bool_or(status <=> 'failed') AND NOT bool_or((status IN ('delivered', 'read')) IS TRUE)"
    customers = checkpoint_to_storage(customer_identities(inputs.customers()))
    buyers = customers.filter("cpf IS NOT NULL")
    treatment_df = checkpoint_to_storage(
        lookup(
            eligible_history.groupBy(*SEND_KEY)
            .agg(*alias_expressions(lost=failed_sql))
            .filter("NOT lost"),
            buyers,
            CUSTOMER_KEY,
        )
    )

    end_epoch = int(send_cutoff.timestamp())
    interval_seconds = control_days * 86400
    start_epoch = treatment_df.selectExpr(
        f"coalesce(min(unix_seconds(sent_at)), {end_epoch})"
    ).first()[0]
    sample_epoch_sql = f"{end_epoch}L - nth * {interval_seconds}L - pmod(xxhash64(cnpj, customer_id, nth), {interval_seconds})"
    num_intervals_sql = f"greatest({end_epoch}L - greatest({start_epoch}L, unix_seconds(registered_ts)), 0) DIV {interval_seconds}"
    sampled_df = (
        buyers.selectExpr("*", f"explode(sequence(0, {num_intervals_sql})) AS nth")
        .selectExpr(
            *buyers.columns, f"timestamp_seconds({sample_epoch_sql}) AS sent_at"
        )
        .filter(
            f"unix_seconds(sent_at) >= {start_epoch} AND (registered_ts > sent_at) IS NOT TRUE"
        )
    )
    joined_df = as_of_join(
        sampled_df,
        project_sends(inputs.history()),
        CUSTOMER_KEY,
        ("sent_at", "sent_at"),
        ties="earlier",
        last_send=earlier("max", "sent_at"),
        next_send=next_value("sent_at"),
    )
    has_nearby_send = in_response_window("sent_at", "last_send") | in_response_window(
        "next_send", "sent_at"
    )
    control_df = joined_df.filter(~coalesce(has_nearby_send, lit(False)))

    observations = (
        treatment_df.selectExpr(
            *sampled_df.columns, "campaign_type", "true AS messaged"
        )
        .unionByName(
            control_df.selectExpr(*sampled_df.columns, "false AS messaged"),
            allowMissingColumns=True,
        )
        .unionByName(
            customers.withColumn("sent_at", lit(as_of)), allowMissingColumns=True
        )
    )
    registered_days_sql = f"IF(registered_ts <= sent_at, {_days_before_send('registered_ts')}, NULL) AS registered_days"
    return observations.selectExpr(
        *CUSTOMER_KEY,
        "cpf",
        "sent_at",
        "campaign_type",
        "messaged",
        registered_days_sql,
    )


def with_uplift(model: LinearModel, observations: DataFrame) -> DataFrame:
    """Add the one-week conversion probability with and without a message, and their difference as ``uplift``."""
    probability = UPLIFT_FEATURES.probability(model)
    return (
        observations.withColumnRenamed("messaged", "was_messaged")
        .withColumn("messaged", lit(False))
        .withColumns({"probability_without": probability, "messaged": lit(True)})
        .withColumns({"probability_with": probability, "messaged": col("was_messaged")})
        .selectExpr(
            "* EXCEPT (was_messaged)",
            "probability_with - probability_without AS uplift",
        )
    )


def evaluate_uplift(predictions: DataFrame) -> DataFrame:
    """Compare observed and predicted conversion rates for treatment and control, by campaign and uplift bin."""
    uplift_bin = alias_expressions(
        uplift_from=f"floor(uplift / {MIN_UPLIFT}) * {MIN_UPLIFT}"
    )
    return predictions.groupBy("campaign_type", *uplift_bin).agg(
        *alias_expressions(
            n_messaged="count_if(messaged)",
            rate_with="avg(int(converted)) FILTER (WHERE messaged)",
            predicted_with="avg(probability_with) FILTER (WHERE messaged)",
            n_unmessaged="count_if(NOT messaged)",
            rate_without="avg(int(converted)) FILTER (WHERE NOT messaged)",
            predicted_without="avg(probability_without) FILTER (WHERE NOT messaged)",
        )
    )


def response_model_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train and backtest a model that predicts whether a message's recipient will convert.

    Saves the ``response`` model and its evaluation report. Returns the holdout sends, each with its predicted
    ``probability`` and whether it ``converted`` within a week.
    """
    workspace = Workspace.at(spark, data, out_dir)
    inputs = workspace.inputs
    holdout_start = day_start(run_day(as_of, -HOLDOUT_DAYS))
    holdout_end = day_start(run_day(as_of, -_RESPONSE_WINDOW.days))
    sends = buyer_sends(
        inputs.history().filter(col("sent_at") < holdout_end), inputs.customers()
    )
    labeled_df = checkpoint_to_storage(
        with_engagement(sends.filter("cpf IS NOT NULL"), inputs.sales(), as_of)
    )
    model = RESPONSE_FEATURES.fit_logistic(
        labeled_df.filter(add_hours("sent_at", RESPONSE_HOURS) < holdout_start),
        "converted",
    )
    predictions = labeled_df.filter(col("sent_at") >= holdout_start).withColumn(
        "probability", RESPONSE_FEATURES.probability(model)
    )
    save_models(
        workspace,
        "response_model",
        evaluate_classifier(predictions, "converted"),
        response=model,
    )
    return predictions.select(*SEND_KEY, "converted", "probability")


def campaign_uplift_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    min_uplift: float = MIN_UPLIFT,
    days: int | None = None,
    control_days: int = CONTROL_DAYS,
) -> DataFrame:
    """Estimate campaign uplift to identify customers whom a message would persuade to buy.

    Returns one row per customer and campaign with next week's purchase probability with and without a message.
    Customers without a CPF are not ``scorable``: they cannot be joined to purchases, so their probabilities are 0.

    Trains on all sends that did not fail, or on those from the last ``days`` days. These are compared with unmessaged
    control weeks, sampled once per customer every ``control_days`` days, adjusting for all campaign targeting
    criteria. The estimate is observational; ``campaign_lift`` reports averages from a true control group.
    """
    workspace = Workspace.at(spark, data, out_dir)
    holdout_start = day_start(run_day(as_of, -HOLDOUT_DAYS))
    observations = checkpoint_to_storage(
        build_uplift_observations(workspace.inputs, as_of, days, control_days)
    )
    observations = checkpoint_to_storage(
        with_engagement(observations, workspace.inputs.sales(), as_of)
    )
    labeled_df = observations.filter("messaged IS NOT NULL")
    train_df = labeled_df.filter(add_hours("sent_at", RESPONSE_HOURS) < holdout_start)
    model, backtest_model = run_concurrently(
        spark,
        *(
            partial(UPLIFT_FEATURES.fit_standardised_logistic, df, "converted")
            for df in (labeled_df, train_df)
        ),
    )
    holdout_df = labeled_df.filter(col("sent_at") >= holdout_start)
    evaluation_df = holdout_df.filter("messaged").unionByName(
        for_campaigns(holdout_df.filter("NOT messaged"), names())
    )
    save_models(
        workspace,
        "campaign_uplift",
        evaluate_uplift(with_uplift(backtest_model, evaluation_df)),
        uplift=model,
    )
    return with_uplift(
        model, for_campaigns(observations.filter("messaged IS NULL"), names())
    ).selectExpr(
        *CUSTOMER_KEY,
        "campaign_type",
        "cpf IS NOT NULL AS scorable",
        *(
            f"IF(scorable, {name}, 0D) AS {name}"
            for name in ("probability_without", "probability_with", "uplift")
        ),
        f"scorable AND uplift >= {min_uplift} AS persuadable",
    )


def _days_before_send(column: str) -> str:
    return f"(unix_seconds(sent_at) - unix_seconds({column})) / 86400"
