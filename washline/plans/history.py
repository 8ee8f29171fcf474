"""Batch jobs for the change feed and message history: backfill, quarantine, repair, re-keying and compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_add, expr, isnotnull, lit, xxhash64

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import by_campaign, flatten, alias_expressions
from washline.functions.dates import local_day
from washline.operators.feed import (
    REJECT_REASON,
    message_events,
    recordable_events,
    rejected_events,
    to_history,
    with_business,
)
from washline.operators.skew import lookup, prefilter_by_keys
from washline.operators.suppression import (
    Cooldowns,
    history_for,
    is_blocking,
    last_message,
)
from washline.plans.campaigns import cooldowns_by_campaign as standard_cooldowns
from washline.schemas import HISTORY_SCHEMA, MESSAGE_KEY
from washline.session import run_concurrently, stored
from washline.sources.inputs import InputSource
from washline.sources.tables import Table
from washline.sources.workspace import Workspace

# The deduplication key for history rows, and the columns that may differ between events with the same key.
_FACT_KEY = [*MESSAGE_KEY, "source", "sent_at", "status", "previous_status"]
_EVENT_DETAIL_COLUMNS = [
    "event_id",
    "customer_id",
    "message_content",
    "phone",
    "created_at",
    "updated_at",
]


def find_missing_history(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return the feed's history rows whose fact key is not yet in the history, keeping the earliest event per key."""
    incoming = flatten(to_history(recordable_events(feed)), "metadata")
    # A day's events match a small fraction of the history, so prefilter it to shuffle only those rows.
    existing = prefilter_by_keys(
        flatten(history, "metadata"), incoming, _FACT_KEY
    ).selectExpr(*_FACT_KEY, "true AS held")
    return (
        incoming.selectExpr(
            *_FACT_KEY,
            "false AS held",
            f"struct({', '.join(_EVENT_DETAIL_COLUMNS)}) AS telling",
        )
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(xxhash64(*_FACT_KEY), *_FACT_KEY)
        .agg(*alias_expressions(held="bool_or(held)", first="min(telling)"))
        .filter("NOT held")
        .selectExpr(*_FACT_KEY, "first.*", "struct(message_id, source) AS metadata")
        .select("event_id", *HISTORY_SCHEMA.names)
    )


def rekey_message_feed(feed: DataFrame, tenants: DataFrame) -> DataFrame:
    """Deduplicate message events and resolve each path ``segment`` to a plain ``cnpj``; ``keyed_by`` records how."""
    return with_business(message_events(feed).distinct(), tenants)


def repair_events(rejected: DataFrame, feed: DataFrame) -> DataFrame:
    """Fill a missing customer id or send time when the events for the same message have exactly one distinct value.

    Adds ``recovered``, which flags events that now pass validation. Existing values are never overwritten.
    """
    related = prefilter_by_keys(feed, rejected, ["path"]).unionByName(
        rejected.select(*feed.columns)
    )
    documents = related.selectExpr("path", "inline(array(before, after))")
    unique_sql = "IF(min({0}) = max({0}), min({0}), NULL)"
    fill_values = documents.groupBy("path").agg(
        *alias_expressions(
            only_customer=unique_sql.format("nullif(customer_id, '')"),
            only_time=unique_sql.format("sent_at"),
        )
    )
    after_sql = """struct(coalesce(nullif(after.customer_id, ''), only_customer, after.customer_id) AS customer_id,
                      coalesce(after.sent_at, only_time) AS sent_at, after.status, after.content, after.phone)"""
    repaired = lookup(rejected, fill_values, ["path"]).withColumn(
        "after", expr(after_sql)
    )
    return repaired.selectExpr(
        *rejected.columns, f"({REJECT_REASON}) IS NULL AS recovered"
    )


def compact_history(stored: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in audit timestamps, keeping the earliest values and summing ``n_copies``."""
    audit_columns = ("created_at", "updated_at")
    content_columns = [
        name for name in HISTORY_SCHEMA.names if name not in audit_columns
    ]
    is_metadata_empty = "metadata.message_id IS NULL AND metadata.source IS NULL"
    return (
        stored.withColumn("metadata", expr(f"IF({is_metadata_empty}, NULL, metadata)"))
        .groupBy(*content_columns)
        .agg(
            *alias_expressions(
                created_at="min(created_at)",
                updated_at="min(updated_at)",
                n_copies="sum(n_copies)",
            )
        )
    )


def suppression_list(
    history: DataFrame, cooldowns: Cooldowns, as_of: datetime
) -> DataFrame:
    """Return the latest message, next eligible date and current suppression status per customer and campaign."""
    days_until_eligible = by_campaign(
        {name: days + 1 for name, days in cooldowns.items() if days is not None}
    )
    return last_message(history_for(history, *cooldowns)).withColumns(
        {
            "free_from": date_add(local_day("last_message_sent"), days_until_eligible),
            "blocked": coalesce(
                is_blocking(cooldowns, as_of, "last_message_sent"), lit(False)
            ),
        }
    )


def append_history_job(
    spark: SparkSession, data: InputSource, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill the history in one batch, after a stream outage or before the stream first starts.

    Returns the appended rows; invalid events go to ``rejected_events``. Missing rows are computed against the current
    history, so reruns are idempotent, even after an interruption.
    """
    workspace = Workspace.at(spark, data, out_dir)
    feed = workspace.inputs.feed()
    missing = find_missing_history(feed, workspace.history.read())
    run_concurrently(
        spark,
        workspace.history.open,
        lambda: workspace.save("rejected_events", rejected_events(feed)),
    )
    return flatten(workspace.history.append(missing), "metadata")


def validate_messages_job(
    spark: SparkSession, data: InputSource, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine events that are missing required fields.

    The full events are written to ``rejected_events`` so that they can be repaired and replayed. Returns one row per
    event with its ``reject_reason`` and delivery count.
    """
    workspace = Workspace.at(spark, data, out_dir)
    quarantined = workspace.save(
        "rejected_events", rejected_events(workspace.inputs.feed())
    ).read()
    return quarantined.groupBy("event_id", "op", *MESSAGE_KEY, "reject_reason").agg(
        *alias_expressions(n_deliveries="count(*)")
    )


def replay_rejected_events_job(
    spark: SparkSession, data: InputSource, *, out_dir: str | None = None
) -> DataFrame:
    """Repair quarantined events from other events for the same message, and append recovered ones to the history.

    Without this, those events would trigger no cooldown. ``rejected_events`` is first updated from the feed, and
    recovered events are removed from it only after they are in the history. Returns one row per rejected event with
    its repaired values and a ``recovered`` flag.
    """
    workspace = Workspace.at(spark, data, out_dir)
    feed = workspace.inputs.feed()
    rejected = rejected_events(feed)
    if previous_version := workspace.versions("rejected_events").latest():
        rejected = rejected.unionByName(Table(previous_version, rejected.schema).read())
    repaired = stored(
        repair_events(
            workspace.save("rejected_events", rejected.distinct()).read(), feed
        )
    )
    recovered = repaired.filter("recovered").select(*feed.columns)
    workspace.history.append(find_missing_history(recovered, workspace.history.read()))
    quarantined = Table(
        workspace.versions("rejected_events").latest(), rejected.schema
    ).read()
    workspace.save(
        "rejected_events", quarantined.join(recovered, "event_id", "left_anti")
    )
    return repaired.select(
        "event_id",
        "op",
        *MESSAGE_KEY,
        "reject_reason",
        "after.customer_id",
        "after.sent_at",
        "after.status",
        "recovered",
    )


def rekey_message_feed_job(
    spark: SparkSession, data: InputSource, *, out_dir: str | None = None
) -> DataFrame:
    """Normalize event paths that use an account id or a prefix to the plain business number (CNPJ).

    The history is keyed by CNPJ, so these events would otherwise trigger no suppression. In the ``rekeyed_feed``
    output, the ``known=true`` partition can be ingested like any feed, and ``known=false`` holds events that match no
    business. Returns how each event was keyed.
    """
    workspace = Workspace.at(spark, data, out_dir)
    keyed = rekey_message_feed(workspace.inputs.feed(), workspace.inputs.tenants())
    path = expr(
        "coalesce(concat('users/', cnpj, '/campaigns/', campaign_type, '/messages/', message_id), path)"
    )
    rewritten = keyed.withColumns({"path": path, "known": isnotnull("cnpj")})
    events = workspace.save("rekeyed_feed", rewritten, ["known"], gather=False).read()
    return events.select("event_id", "segment", "keyed_by", *MESSAGE_KEY)


def compact_history_job(
    spark: SparkSession, data: InputSource, *, out_dir: str | None = None
) -> DataFrame:
    """Compact the history by deduplicating rows and merging the small files written by streams.

    Audiences are unaffected. The new version is committed only after verifying that its ``n_copies`` sum matches the
    input rows. Returns the new version.
    """
    return flatten(
        Workspace.at(spark, data, out_dir).history.compact(compact_history), "metadata"
    )


def last_message_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Report which customers are in a cooldown and when it ends.

    Returns one row per customer and standard campaign that has messaged them, with the latest send time, the next
    eligible date (``free_from``) and whether they are ``blocked`` on the run date.
    """
    return suppression_list(
        Workspace.at(spark, data, out_dir).inputs.history(), standard_cooldowns(), as_of
    )
