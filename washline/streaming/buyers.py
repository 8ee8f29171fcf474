"""Streaming aggregations of sales per buyer: running totals, loyalty milestones and visits."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, isnull, when

from washline.clock import DEFAULT_AS_OF, day_start, end_of_run_day, run_day
from washline.functions.columns import money_sql, alias_expressions, partition_window
from washline.functions.dates import add_hours, local_day
from washline.operators.purchases import (
    IS_VOUCHER,
    LOYALTY_PURCHASES,
    LOYALTY_START,
    purchases,
    sales_since,
    with_purchase_ages,
)
from washline.schemas import BUYER_KEY, TIMESTAMP, INT, LONG, MONEY, STRING, struct
from washline.sources.inputs import InputSource
from washline.sources.workspace import Workspace
from washline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    foreach_batch,
    run_streams,
)
from washline.streaming.sinks import UpsertTable

VISIT_GAP_HOURS = 2

VISITS_SCHEMA = struct(
    cnpj=STRING,
    cpf=STRING,
    visit_start=TIMESTAMP,
    visit_end=TIMESTAMP,
    n_purchases=LONG,
    total_spent=MONEY,
)
FIRST_PURCHASES_SCHEMA = struct(cnpj=STRING, cpf=STRING, nth=INT, sold_at=TIMESTAMP)
MILESTONES_SCHEMA = struct(
    cnpj=STRING,
    cpf=STRING,
    first_purchase_at=TIMESTAMP,
    qualified_at=TIMESTAMP,
    days_to_qualify=INT,
)


def track_purchase_totals(
    workspace: Workspace,
    sales_df: DataFrame,
    as_of: datetime,
    pace: TriggerConfig = AVAILABLE_NOW,
    start_date: date = LOYALTY_START,
) -> UpsertTable:
    """Maintain purchase totals per buyer, from which :func:`get_profiles_as_of` builds a given day's profiles.

    The loyalty period extends daily, so purchases dated after ``as_of`` are aggregated per day, with ``counts_from``
    as their effective date. This keeps the table valid for every later run without reprocessing sales.
    """
    effective_date = when(col("sold_at") >= end_of_run_day(as_of), local_day("sold_at"))
    totals_df = (
        purchases(sales_df)
        .withColumn("since_start", col("sold_at") >= day_start(start_date))
        .groupBy(*BUYER_KEY, effective_date.alias("counts_from"))
        .agg(
            *alias_expressions(
                last_purchase_ts="max(sold_at)",
                last_voucher_ts=f"max(IF({IS_VOUCHER}, sold_at, NULL))",
                purchase_count="count_if(since_start)",
                total_spent="sum(IF(since_start, amount, NULL))",
            )
        )
    )
    table = UpsertTable(
        workspace.folder / "purchase_totals",
        totals_df.schema,
        [*BUYER_KEY, "counts_from"],
    )
    run_streams(
        workspace,
        pace,
        purchase_totals=foreach_batch(totals_df, table.write).outputMode("update"),
    )
    return table


def get_profiles_as_of(totals_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the purchase profiles at ``as_of``, which must not be earlier than the stream's own ``as_of``."""
    is_effective = isnull("counts_from") | (col("counts_from") <= run_day(as_of))
    profiles_df = (
        totals_df.withColumn("counts", is_effective)
        .groupBy(*BUYER_KEY)
        .agg(
            *alias_expressions(
                last_purchase_ts="max(last_purchase_ts)",
                last_voucher_ts="max(last_voucher_ts)",
                purchase_count="sum(IF(counts, purchase_count, 0))",
                total_spent=f"CAST(sum(IF(counts, total_spent, NULL)) AS {MONEY.simpleString()})",
                period_last_ts="max(last_purchase_ts) FILTER (WHERE counts AND purchase_count > 0)",
            )
        )
    )
    return with_purchase_ages(profiles_df, as_of)


def get_earliest_purchases(purchases_df: DataFrame, limit: int) -> DataFrame:
    """Return each buyer's first ``limit`` purchases, ranked. Spark applies the limit per task before the shuffle."""
    rank_expr = "row_number() OVER (PARTITION BY cpf, cnpj ORDER BY sold_at) AS nth"
    return purchases_df.selectExpr(*BUYER_KEY, rank_expr, "sold_at").filter(
        f"nth <= {limit}"
    )


def loyalty_milestones(
    first_purchases_df: DataFrame, min_purchases: int = LOYALTY_PURCHASES
) -> DataFrame:
    """Return the first purchase time, qualification time and days to qualify for buyers who reached ``min_purchases``."""
    return (
        first_purchases_df.groupBy(*BUYER_KEY)
        .agg(
            *alias_expressions(
                first_purchase_at="min(sold_at)",
                qualified_at=f"max(sold_at) FILTER (WHERE nth = {min_purchases})",
            )
        )
        .filter("qualified_at IS NOT NULL")
        .withColumn(
            "days_to_qualify",
            datediff(local_day("qualified_at"), local_day("first_purchase_at")),
        )
    )


def track_milestones(
    workspace: Workspace,
    sales_df: DataFrame,
    pace: TriggerConfig = AVAILABLE_NOW,
    start_date: date = LOYALTY_START,
    min_purchases: int = LOYALTY_PURCHASES,
) -> UpsertTable:
    """Maintain a table of buyers who reached ``min_purchases`` since ``start_date``, effective from ``qualified_at``.

    A second table stores each buyer's first ``min_purchases`` purchases, the only state needed to handle late sales.
    """
    first_purchases_table = UpsertTable(
        workspace.folder / "first_purchases",
        FIRST_PURCHASES_SCHEMA,
        [*BUYER_KEY, "nth"],
        bucket_by=BUYER_KEY,
    )
    milestones_table = UpsertTable(
        workspace.folder / "loyalty_milestones", MILESTONES_SCHEMA, BUYER_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = first_purchases_table.read(
            before=batch_id, only=batch_df.select(*BUYER_KEY)
        ).drop("nth")
        first_purchases_table.write(
            get_earliest_purchases(batch_df.unionByName(existing_df), min_purchases),
            batch_id,
        )
        milestones_table.write(
            loyalty_milestones(
                first_purchases_table.changed_by(batch_id), min_purchases
            ),
            batch_id,
        )

    purchases_df = sales_since(purchases(sales_df), start_date).select(
        *BUYER_KEY, "sold_at"
    )
    run_streams(
        workspace, pace, loyalty_milestones=foreach_batch(purchases_df, process_batch)
    )
    return milestones_table


def merge_visits(
    purchases_df: DataFrame,
    existing_visits_df: DataFrame,
    gap_hours: int = VISIT_GAP_HOURS,
) -> DataFrame:
    """Sessionize new purchases, returning new or updated visits and ``deleted`` tombstones for superseded ones.

    Purchases in the same ``gap_hours`` time bucket always belong to one visit, so they are pre-aggregated per bucket.
    This leaves at most a few intervals per buyer per day to merge, regardless of the number of payments.
    """
    intervals_df = (
        purchases_df.groupBy(
            *BUYER_KEY,
            *alias_expressions(
                slot=f"floor(unix_seconds(sold_at) / {gap_hours * 3600})"
            ),
        )
        .agg(
            *alias_expressions(
                visit_start="min(sold_at)",
                visit_end="max(sold_at)",
                n_purchases="count(*)",
                total_spent="sum(amount)",
            )
        )
        .selectExpr(*VISITS_SCHEMA.names, "true AS is_new")
        .unionByName(existing_visits_df.selectExpr("*", "false AS is_new"))
    )
    buyer_window = partition_window(BUYER_KEY).orderBy("visit_start")
    session_expiry = F.max(add_hours("visit_end", gap_hours)).over(
        buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = intervals_df.withColumn("reach", session_expiry).withColumn(
        "merged_start",
        expr("max(IF(visit_start <= reach, NULL, visit_start))").over(buyer_window),
    )
    # Each interval adds to its merged visit. An existing visit that now starts earlier also tombstones its old key.
    changes_df = sessionized_df.selectExpr(
        *BUYER_KEY,
        """stack(2, merged_start, visit_end, n_purchases, total_spent, is_new,
                    IF(is_new, NULL, nullif(visit_start, merged_start)), NULL, 0L, NULL, true)
           AS (visit_start, visit_end, n_purchases, total_spent, changed)""",
    )
    return (
        changes_df.filter("visit_start IS NOT NULL")
        .groupBy(*BUYER_KEY, "visit_start")
        .agg(
            *alias_expressions(
                visit_end="max(visit_end)",
                n_purchases="sum(n_purchases)",
                total_spent=money_sql("sum(total_spent)"),
                changed="bool_or(changed)",
            )
        )
        .filter("changed")
        .selectExpr(*VISITS_SCHEMA.names, "n_purchases = 0 AS deleted")
    )


def track_visits(
    workspace: Workspace, sales_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
) -> UpsertTable:
    """Maintain the visits table. Spark's session windows require a watermark, which would drop late sales."""
    table = UpsertTable(
        workspace.folder / "visits",
        VISITS_SCHEMA,
        [*BUYER_KEY, "visit_start"],
        bucket_by=BUYER_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_visits_df = table.read(
            before=batch_id, only=batch_df.select(*BUYER_KEY)
        )
        table.write(merge_visits(batch_df, existing_visits_df), batch_id)

    purchases_df = purchases(sales_df).select(*BUYER_KEY, "sold_at", "amount")
    run_streams(workspace, pace, visits=foreach_batch(purchases_df, process_batch))
    return table


def stream_purchase_profile_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running totals per buyer so that the daily run can avoid a full scan of sales.

    The ``purchase_totals`` table is updated as sales arrive. Returns each buyer's latest purchase, latest voucher and
    loyalty totals for the run at ``as_of``.
    """
    workspace = Workspace.at(spark, data, out_dir)
    totals_table = track_purchase_totals(
        workspace, workspace.inputs.sales_stream(pace.files_per_batch), as_of, pace
    )
    profiles_df = get_profiles_as_of(totals_table.read(), as_of)
    return profiles_df.select(
        *BUYER_KEY,
        "last_purchase_ts",
        "last_voucher_ts",
        "purchase_count",
        "total_spent",
    )


def stream_loyalty_milestones_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Record new loyalty customers as they qualify.

    The ``loyalty_milestones`` table has one row per buyer with at least five purchases in the period, showing when
    they qualified and how long it took. Returns the buyers who qualified by the end of the run day.
    """
    workspace = Workspace.at(spark, data, out_dir)
    milestones_table = track_milestones(
        workspace, workspace.inputs.sales_stream(pace.files_per_batch), pace
    )
    return milestones_table.read().filter(col("qualified_at") < end_of_run_day(as_of))


def stream_visits_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize machine payments into shop visits.

    One laundry load has separate washer and dryer payments, which inflates purchase counts. A visit ends after two
    hours of inactivity. Returns the ``visits`` table, with each visit's start, end, payment count and total spend.
    """
    workspace = Workspace.at(spark, data, out_dir)
    return track_visits(
        workspace, workspace.inputs.sales_stream(pace.files_per_batch), pace
    ).read()
