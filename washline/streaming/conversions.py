"""Match sent messages to purchases made within the next seven days, regardless of arrival order.

A stream-stream join would pair each of a buyer's sends with every purchase of that week in a single task, which is
quadratic for a hot key such as a shared shop-counter CPF. Instead, both streams are logged, and the sends a micro-batch
can affect are re-evaluated against the buyer's running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, floor, lit

from washline.operators.feed import recordable_events
from washline.operators.messages import purchases_after, response_week, with_buyer
from washline.operators.purchases import purchases
from washline.operators.skew import distinct_businesses, lookup, prefilter_by_keys
from washline.schemas import (
    BUYER_KEY,
    CAMPAIGN,
    CUSTOMER_KEY,
    TIMESTAMP,
    LONG,
    MONEY,
    STRING,
    struct,
)
from washline.session import run_concurrently, checkpoint_to_storage
from washline.sources.inputs import InputSource
from washline.sources.workspace import Workspace
from washline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    foreach_batch,
    run_streams,
)
from washline.streaming.sinks import PartitionedLog, UpsertTable

_SENDS_SCHEMA = struct(
    event_id=LONG,
    cnpj=STRING,
    campaign_type=STRING,
    customer_id=STRING,
    sent_at=TIMESTAMP,
)
CONVERSIONS_SCHEMA = struct(
    _SENDS_SCHEMA, first_purchase_at=TIMESTAMP, n_purchases=LONG, revenue=MONEY
)

_WEEKS_PER_PARTITION = 4


def track_conversions(
    workspace: Workspace,
    feed_df: DataFrame,
    sales_df: DataFrame,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> UpsertTable:
    """Maintain a table of converted sends.

    Each micro-batch reads the logs only around its own weeks, and reads logs and customers only for its own businesses.
    A send's buyer is resolved whenever the send or a nearby purchase arrives, allowing for late customer records.
    """
    create_events_df = (
        recordable_events(feed_df.filter("op = 'create'"))
        .select("event_id", *CAMPAIGN, "after.customer_id", "after.sent_at")
        .withColumn("week", response_week("sent_at"))
    )
    purchases_df = (
        purchases(sales_df)
        .select(*BUYER_KEY, "sold_at", "amount")
        .withColumn("week", response_week("sold_at"))
    )
    partition_expr = floor(col("week") / _WEEKS_PER_PARTITION)
    send_log = PartitionedLog(
        workspace.folder / "conversion_sends",
        create_events_df.schema,
        partition_expr,
        ["cnpj", "week"],
    )
    purchase_log = PartitionedLog(
        workspace.folder / "conversion_purchases",
        purchases_df.schema,
        partition_expr,
        ["cnpj", "week"],
    )
    table = UpsertTable(
        workspace.folder / "conversions", CONVERSIONS_SCHEMA, ["event_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sends_df = batch_df.filter("event_id IS NOT NULL")
        new_purchases_df = batch_df.filter("event_id IS NULL")
        _, _, inputs = run_concurrently(
            workspace.spark,
            lambda: send_log.write(new_sends_df, batch_id),
            lambda: purchase_log.write(new_purchases_df, batch_id),
            lambda: workspace.inputs.of_businesses(distinct_businesses(batch_df)),
        )
        lookback_weeks_df = _get_buyer_weeks(new_purchases_df, "week - 1, week")
        logged_sends_df = inputs.in_view(
            send_log.read(before=batch_id, near=lookback_weeks_df)
        ).withColumn("is_new", lit(False))
        sends_df = checkpoint_to_storage(
            new_sends_df.selectExpr(
                *create_events_df.columns, "true AS is_new"
            ).unionByName(logged_sends_df)
        )
        sends_df = with_buyer(
            sends_df,
            prefilter_by_keys(
                inputs.customers().selectExpr("*", "string(id) AS customer_id"),
                sends_df,
                CUSTOMER_KEY,
            ),
        )
        # New sends are always evaluated, so only weeks with previously logged sends need checking for new purchases.
        recompute_weeks_df = _filter_to_matching_weeks(
            lookback_weeks_df, logged_sends_df
        ).withColumn("is_answered", lit(True))
        flagged_sends_df = lookup(
            sends_df, recompute_weeks_df, lookback_weeks_df.columns, "left"
        )
        affected_sends_df = checkpoint_to_storage(
            flagged_sends_df.filter("cpf IS NOT NULL AND (is_new OR is_answered)")
            .select(*create_events_df.columns, "cpf")
            .distinct()
        )
        attribution_weeks_df = _get_buyer_weeks(affected_sends_df, "week, week + 1")
        logged_purchases_df = inputs.in_view(
            purchase_log.read(before=batch_id, near=attribution_weeks_df)
        )
        combined_purchases_df = _filter_to_matching_weeks(
            new_purchases_df.select(*purchases_df.columns).unionByName(
                logged_purchases_df
            ),
            attribution_weeks_df,
        )
        # Checkpoint the filtered purchases because the running totals scan them several times.
        candidate_purchases_df = checkpoint_to_storage(
            prefilter_by_keys(
                combined_purchases_df,
                attribution_weeks_df,
                attribution_weeks_df.columns,
                always=True,
            )
        )
        table.write(
            purchases_after(affected_sends_df, candidate_purchases_df).filter(
                "n_purchases > 0"
            ),
            batch_id,
        )

    events_df = create_events_df.unionByName(purchases_df, allowMissingColumns=True)
    run_streams(workspace, pace, conversions=foreach_batch(events_df, process_batch))
    return table


def stream_conversions_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Report conversions while a campaign is still running.

    The ``conversions`` table has one row per send whose buyer purchased within the next seven days, with the first
    purchase time, purchase count and revenue. Returns its current rows.
    """
    workspace = Workspace.at(spark, data, out_dir)
    inputs = workspace.inputs
    feed_df = inputs.feed_stream(pace.files_per_batch)
    sales_df = inputs.sales_stream(pace.files_per_batch)
    return track_conversions(workspace, feed_df, sales_df, pace).read()


def _get_buyer_weeks(df: DataFrame, weeks_sql: str) -> DataFrame:
    """Return distinct (buyer, week) pairs by exploding the comma-separated SQL expressions in ``weeks_sql``."""
    return df.selectExpr(*BUYER_KEY, f"explode(array({weeks_sql})) AS week").distinct()


def _filter_to_matching_weeks(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the weeks present in ``reference_df``. Distinct weeks are few enough to broadcast safely."""
    return df.join(
        broadcast(reference_df.select("week").distinct()), "week", "left_semi"
    )
