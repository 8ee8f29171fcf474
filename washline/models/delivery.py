"""Predict message delivery failures before sending."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from washline.clock import DEFAULT_AS_OF, day_start, run_day
from washline.functions.columns import alias_expressions
from washline.models.training import Features, evaluate_classifier, save_models
from washline.operators.messages import LOGGED_AT, message_rows
from washline.operators.running import as_of_join, earlier
from washline.schemas import MESSAGE_KEY
from washline.session import run_concurrently, checkpoint_to_storage
from washline.sources.inputs import InputSource
from washline.sources.workspace import Workspace

# Messages from the last 73 days are held out from training for evaluation.
HOLDOUT_DAYS = 73

FAILURE_FEATURES = Features(
    {
        "no_phone": "phone IS NULL",
        # A Brazilian mobile number: country code, area code, 9 and eight more digits.
        "not_mobile": "phone NOT RLIKE '^55[0-9]{2}9[0-9]{8}$'",
        "log_failures": "log1p(n_failed_before)",
        "log_deliveries": "log1p(n_delivered_before)",
        "failure_share": "try_divide(n_failed_before, n_failed_before + n_delivered_before)",
    }
)


def messages_with_delivery_history(history: DataFrame) -> DataFrame:
    """Return each message with its phone number's failure and delivery counts, as logged before its first attempt.

    ``failed`` is the message's own outcome, and is null while the message is pending.
    """
    attempts = checkpoint_to_storage(
        message_rows(history)
        .groupBy(*MESSAGE_KEY, *alias_expressions(phone="nullif(phone, '')"))
        .agg(
            *alias_expressions(
                sent_at="min(sent_at)",
                failed="bool_or(status <=> 'failed')",
                delivered="bool_or(status <=> 'delivered')",
                failed_at=f"min({LOGGED_AT}) FILTER (WHERE status = 'failed')",
                delivered_at=f"min({LOGGED_AT}) FILTER (WHERE status = 'delivered')",
            )
        )
    )
    status_events = (
        attempts.filter("phone IS NOT NULL")
        .selectExpr(
            "cnpj",
            "phone",
            "stack(2, failed_at, 1L, delivered_at, 0L) AS (logged_at, failure)",
        )
        .filter("logged_at IS NOT NULL")
    )
    messages = attempts.groupBy(*MESSAGE_KEY).agg(
        *alias_expressions(
            sent_at="min(sent_at)",
            failed="CASE WHEN bool_or(delivered) THEN false WHEN bool_or(failed) THEN true END",
            own="min(struct(phone, failed_at, delivered_at)) FILTER (WHERE phone IS NOT NULL)",
        )
    )
    joined_df = as_of_join(
        messages.filter("sent_at IS NOT NULL").selectExpr(
            *MESSAGE_KEY, "sent_at", "failed", "own.*"
        ),
        status_events,
        ["cnpj", "phone"],
        ("sent_at", "logged_at"),
        ties="later",
        failures=earlier("sum", "failure"),
        deliveries=earlier("sum", "1 - failure"),
    )
    # With clock skew, a message's own outcome can be logged before its send time. Exclude it to avoid label leakage.
    return joined_df.selectExpr(
        *MESSAGE_KEY,
        "sent_at",
        "phone",
        "coalesce(failures, 0) - IF(failed_at < sent_at, 1, 0) AS n_failed_before",
        "coalesce(deliveries, 0) - IF(delivered_at < sent_at, 1, 0) AS n_delivered_before",
        "failed",
    )


def delivery_failure_model_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train and backtest a model that predicts message delivery failure.

    Features are the phone number's format and delivery history. Saves the ``delivery_failure`` model and its
    evaluation report. Returns the holdout messages that have a final status, with their ``probability`` and outcome.
    """
    workspace = Workspace.at(spark, data, out_dir)
    history = workspace.inputs.history()
    holdout_start = day_start(run_day(as_of, -HOLDOUT_DAYS))

    def build_labeled_messages(df: DataFrame) -> DataFrame:
        return messages_with_delivery_history(df).filter("failed IS NOT NULL")

    model, holdout_df = run_concurrently(
        spark,
        lambda: FAILURE_FEATURES.fit_logistic(
            build_labeled_messages(history.filter(expr(LOGGED_AT) < holdout_start)),
            "failed",
        ),
        lambda: checkpoint_to_storage(
            build_labeled_messages(history).filter(col("sent_at") >= holdout_start)
        ),
    )
    predictions = holdout_df.withColumn(
        "probability", FAILURE_FEATURES.probability(model)
    )
    save_models(
        workspace,
        "delivery_failure_model",
        evaluate_classifier(predictions, "failed"),
        delivery_failure=model,
    )
    return predictions.select(*MESSAGE_KEY, "failed", "probability")
