"""Campaign effectiveness reports. Only ``campaign_lift`` has a control group; the others are observational."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    trunc,
    unix_date,
    when,
)

from washline.clock import DEFAULT_AS_OF, end_of_run_day, run_day
from washline.functions.columns import money_sql, alias_expressions, partition_window
from washline.functions.dates import local_day, local_month, registration_day
from washline.operators.contacts import customer_identities
from washline.operators.messages import (
    RESPONSE_HOURS,
    buyer_sends,
    in_response_window,
    purchases_after,
    response_week,
    distinct_sends,
    with_buyer,
)
from washline.operators.purchases import (
    INACTIVE_DAYS,
    IS_VOUCHER,
    purchases,
    sales_through,
)
from washline.operators.running import as_of_join, earlier
from washline.operators.skew import lookup
from washline.operators.suppression import history_for, last_message
from washline.schemas import BUYER_KEY, CAMPAIGN, CUSTOMER_KEY, SEND_KEY
from washline.session import checkpoint_to_storage
from washline.sources.inputs import InputSource, Inputs

UNATTRIBUTED = "(none)"
ACTIVATION_DAYS = 30


def campaign_conversion(inputs: Inputs) -> DataFrame:
    """Count sends followed within a week by a purchase, and by a voucher payment, per campaign and month.

    A send's response window spans the end of one weekly bucket and the start of the next. A buyer's first and last
    purchase per bucket are therefore sufficient, and each send joins to at most two rows regardless of purchase volume.
    """
    send_week = response_week("sent_at")
    sends = with_buyer(distinct_sends(inputs.history()), inputs.customers())
    weekly_purchases = (
        purchases(inputs.sales())
        .groupBy(*BUYER_KEY, response_week("sold_at").alias("week"))
        .agg(
            *alias_expressions(
                first_purchase="min(sold_at)",
                last_purchase="max(sold_at)",
                first_voucher=f"min(sold_at) FILTER (WHERE {IS_VOUCHER})",
                last_voucher=f"max(sold_at) FILTER (WHERE {IS_VOUCHER})",
            )
        )
    )

    def has_response(kind: str) -> Column:
        return bool_or(
            (col(f"last_{kind}") > col("sent_at"))
            & in_response_window(f"first_{kind}", "sent_at")
        )

    return (
        lookup(
            sends.withColumn("week", explode(array(send_week, send_week + 1))),
            weekly_purchases,
            [*BUYER_KEY, "week"],
            "left",
        )
        .groupBy(*SEND_KEY)
        .agg(
            has_response("purchase").alias("converted"),
            has_response("voucher").alias("redeemed"),
        )
        .groupBy(*CAMPAIGN, local_month("sent_at").alias("send_month"))
        .agg(
            *alias_expressions(
                n_sends="count(*)",
                n_converted="count_if(converted)",
                n_voucher="count_if(redeemed)",
            )
        )
        .selectExpr("*", "n_converted / n_sends AS conversion_rate")
    )


def campaign_lift(inputs: Inputs, as_of: datetime) -> DataFrame:
    """Compare the treatment and holdout groups over the week after assignment, per business and campaign."""
    matured_draws = inputs.draws().filter(
        col("drawn_at") <= as_of - timedelta(hours=RESPONSE_HOURS)
    )
    draws_as_sends = matured_draws.withColumnRenamed("drawn_at", "sent_at")
    assignments = draws_as_sends.groupBy(*SEND_KEY).agg(
        *alias_expressions(held_out="min_by(held_out, draw_id)")
    )
    outcomes = purchases_after(
        checkpoint_to_storage(with_buyer(assignments, inputs.customers())),
        purchases(inputs.sales()),
    )
    agg_exprs = {}
    for arm, condition in {"messaged": "NOT held_out", "held_out": "held_out"}.items():
        agg_exprs[f"n_{arm}"] = f"count_if({condition})"
        agg_exprs[f"rate_{arm}"] = (
            f"try_divide(count_if({condition} AND n_purchases > 0), count_if({condition}))"
        )
        agg_exprs[f"cents_{arm}"] = (
            f"sum(CAST(revenue * 100 AS DECIMAL(28, 0))) FILTER (WHERE {condition})"
        )
    # Use integer cents and a single division so the result is rounded only once.
    excess_sql = "cents_messaged * n_held_out - cents_held_out * n_messaged"
    incremental_revenue_sql = (
        "(halves - halves % (2 * n_held_out)) / (200 * n_held_out)"
    )
    return (
        outcomes.groupBy(*CAMPAIGN)
        .agg(*alias_expressions(**agg_exprs))
        .selectExpr(
            "*",
            f"{excess_sql} AS excess",
            "2 * excess + IF(excess < 0, -n_held_out, n_held_out) AS halves",
        )
        .selectExpr(
            *CAMPAIGN,
            "n_messaged",
            "n_held_out",
            "rate_messaged",
            "rate_held_out",
            "rate_messaged - rate_held_out AS lift",
            """sqrt(try_divide(rate_messaged * (1 - rate_messaged), n_messaged)
                    + try_divide(rate_held_out * (1 - rate_held_out), n_held_out)) AS std_error""",
            f"CAST(IF(n_held_out > 0, {incremental_revenue_sql}, NULL) AS DECIMAL(28, 2)) AS extra_revenue",
        )
    )


def revenue_attribution(inputs: Inputs) -> DataFrame:
    """Aggregate monthly purchases, buyers and revenue by last-touch campaign, with a one-week lookback window.

    Ties on send time go to the first campaign by name.
    """
    with_last_touch = as_of_join(
        purchases(inputs.sales()).select(*BUYER_KEY, "sold_at", "amount"),
        buyer_sends(inputs.history(), inputs.customers()).filter("cpf IS NOT NULL"),
        BUYER_KEY,
        ("sold_at", "sent_at"),
        ties="later",
        touch=earlier("min", "struct(-unix_micros(sent_at), campaign_type, sent_at)"),
    )
    attributed_campaign = when(
        in_response_window("sold_at", "touch.sent_at"), col("touch.campaign_type")
    ).otherwise(UNATTRIBUTED)
    return with_last_touch.groupBy(
        "cnpj",
        local_month("sold_at").alias("sale_month"),
        attributed_campaign.alias("campaign_type"),
    ).agg(
        *alias_expressions(
            n_purchases="count(*)",
            n_buyers="count(DISTINCT cpf)",
            revenue=money_sql("sum(amount)"),
        )
    )


def winback_episodes(
    inputs: Inputs, as_of: datetime, min_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return gaps of at least ``min_days`` between a buyer's purchase days, with the reactivation send count for each.

    An ongoing gap has a null ``return_day`` and is measured up to the run date.
    """
    reactivation_history = history_for(inputs.history(), "reactivation").filter(
        col("sent_at") < end_of_run_day(as_of)
    )
    sends = with_buyer(distinct_sends(reactivation_history), inputs.customers()).filter(
        "cpf IS NOT NULL"
    )
    purchase_events = purchases(sales_through(inputs.sales(), as_of))
    daily_activity = (
        purchase_events.selectExpr(*BUYER_KEY, "sold_at AS at", "true AS bought")
        .unionByName(sends.selectExpr(*BUYER_KEY, "sent_at AS at", "false AS bought"))
        .groupBy(*BUYER_KEY, local_day("at").alias("day"))
        .agg(
            *alias_expressions(bought="bool_or(bought)", n_sends="count_if(NOT bought)")
        )
    )
    # One row per buyer and day bounds the window partition size, even for a placeholder CPF shared by walk-ins.
    newest_first = partition_window(BUYER_KEY).orderBy(desc("day"))
    sends_after = F.sum("n_sends").over(newest_first) - col("n_sends")
    return_day = lag("day").over(newest_first)
    return (
        daily_activity.withColumn("sends_after", sends_after)
        .filter("bought")
        .select(
            *BUYER_KEY,
            col("day").alias("last_day"),
            return_day.alias("return_day"),
            datediff(coalesce(return_day, lit(run_day(as_of))), "day").alias(
                "days_away"
            ),
            (col("sends_after") - lag("sends_after", 1, 0).over(newest_first)).alias(
                "n_sends"
            ),
        )
        .filter(f"days_away >= {min_days}")
    )


def welcome_activation(inputs: Inputs, days: int = ACTIVATION_DAYS) -> DataFrame:
    """Count customers with 1+ and 2+ purchase days in the ``days`` after signup, by signup month and welcome status."""
    welcomed = last_message(history_for(inputs.history(), "welcome")).selectExpr(
        *CUSTOMER_KEY, "true AS welcomed"
    )
    registrations = (
        customer_identities(inputs.customers())
        .filter("registered_ts IS NOT NULL")
        .join(welcomed, CUSTOMER_KEY, "left")
        .select(
            *BUYER_KEY,
            registration_day().alias("day"),
            isnotnull("welcomed").alias("welcomed"),
        )
    )
    purchase_events = purchases(inputs.sales()).select(
        *BUYER_KEY, local_day("sold_at").alias("day")
    )
    # Purchases have a null "welcomed", so a CPF has at most three rows per day, however many customers share it.
    timeline = (
        registrations.unionByName(purchase_events, allowMissingColumns=True)
        .groupBy(*BUYER_KEY, "day", "welcomed")
        .count()
    )
    activation_window = (
        partition_window(BUYER_KEY).orderBy(unix_date("day")).rangeBetween(1, days)
    )
    return (
        timeline.withColumn(
            "days_bought", count_if(isnull("welcomed")).over(activation_window)
        )
        .filter("welcomed IS NOT NULL")
        .groupBy("cnpj", trunc("day", "month").alias("registration_month"), "welcomed")
        .agg(
            *alias_expressions(
                n_customers="sum(count)",
                n_returned="sum(IF(days_bought >= 1, count, 0))",
                n_repeated="sum(IF(days_bought >= 2, count, 0))",
            )
        )
    )


def campaign_conversion_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report each campaign's seven-day conversion rate.

    Returns one row per business, campaign and send month, with counts of all sends, converted sends, and sends
    followed by a voucher redemption.
    """
    return campaign_conversion(Inputs.of(spark, data))


def campaign_lift_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure each campaign's lift against a randomized holdout group.

    Returns one row per business and campaign with both groups' purchase rates in the week after assignment, their
    difference and its standard error, and the incremental revenue. This is an intention-to-treat analysis: everyone
    outside the holdout counts as messaged, even if delivery failed, because only the assignment is random.
    """
    return campaign_lift(Inputs.of(spark, data), as_of)


def revenue_attribution_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report monthly revenue per campaign using last-touch attribution.

    Each purchase is attributed to the buyer's latest send in the preceding seven days, or to ``(none)``, so the rows
    for a business and month sum to its total purchases.
    """
    return revenue_attribution(Inputs.of(spark, data))


def winback_episodes_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report win-back outcomes for buyers who were inactive long enough to qualify for reactivation.

    Returns one row per purchase gap of at least 90 days, with its reactivation send count and ``return_day``, if any.
    """
    return winback_episodes(Inputs.of(spark, data), as_of)


def welcome_activation_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare activation between customers who were and were not sent a welcome message.

    Returns one row per business, registration month and ``welcomed`` flag, with the number of customers who purchased
    on at least one, and at least two, of the 30 days after registration.
    """
    return welcome_activation(Inputs.of(spark, data))
