"""Convert document change events to history rows. All steps are stateless, so streaming and backfills share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, regexp_extract

from washline.schemas import MESSAGE_KEY

# Messages are stored at users/{cnpj}/campaigns/{campaign_type}/messages/{message_id}.
MESSAGE_PATH = r"\Ausers/[^/]+/campaigns/[^/]+/messages/[^/]+\z"

# A CNPJ path segment: 14 digits with an optional prefix.
_BUSINESS_SEGMENT = r"\A(?:CNPJ_)?([0-9]{14})\z"

# The metadata.source values for history rows derived from creates and from status changes.
CREATE_SOURCE = "cloud-function"
STATUS_CHANGE_SOURCE = "status-update"

IS_CHANGE = "op IN ('create', 'update')"
IS_STATUS_UNCHANGED = "op = 'update' AND before.status <=> after.status"

# A create requires a customer, a send time and a status. A status change requires only the send time.
REJECT_REASON = """
    CASE WHEN op = 'create' AND coalesce(after.customer_id, '') = '' THEN 'no_customer'
         WHEN after.sent_at IS NULL THEN 'no_sent_at'
         WHEN op = 'create' AND coalesce(after.status, '') = '' THEN 'no_status' END
"""


def is_message_path() -> Column:
    """Return whether the event path refers to a message rather than a parent, sibling or nested document."""
    return col("path").rlike(MESSAGE_PATH)


def message_events(feed: DataFrame) -> DataFrame:
    """Return all message events, including deletes, with the three path parameters extracted verbatim."""
    events = feed.filter(is_message_path()).drop(*MESSAGE_KEY)
    return events.selectExpr(
        "*",
        "split_part(path, '/', 2) AS cnpj",
        "split_part(path, '/', 4) AS campaign_type",
        "split_part(path, '/', 6) AS message_id",
    )


def message_changes(feed: DataFrame) -> DataFrame:
    """Return message create and update events."""
    return message_events(feed.filter(IS_CHANGE))


def status_changes(changes: DataFrame) -> DataFrame:
    """Return updates that change the status. Any transition counts, including to and from null."""
    return changes.filter(f"op = 'update' AND NOT ({IS_STATUS_UNCHANGED})")


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Flatten change events into the message key, the recipient, and the previous and new status."""
    return changes.selectExpr(
        "event_id",
        "op",
        *MESSAGE_KEY,
        "after.customer_id",
        "after.sent_at",
        "before.status AS previous_status",
        "after.status",
        "changed_at",
    )


def with_business(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Resolve the path ``segment`` to an unprefixed ``cnpj``, or null, and record the key type in ``keyed_by``."""
    accounts = tenants.filter("cnpj != ''").selectExpr(
        "tenant_id AS segment", "cnpj AS account_cnpj"
    )
    events = events.withColumnRenamed("cnpj", "segment")
    parsed_cnpj = nullif(regexp_extract("segment", _BUSINESS_SEGMENT, 1), lit(""))
    return (
        events.join(accounts, "segment", "left")
        .withColumn("number", parsed_cnpj)
        .selectExpr(
            *events.columns,
            """CASE WHEN number = segment THEN 'cnpj' WHEN number IS NOT NULL THEN 'prefixed'
                    WHEN account_cnpj IS NOT NULL THEN 'account' ELSE 'unknown' END AS keyed_by""",
            "coalesce(number, account_cnpj) AS cnpj",
        )
    )


def with_reject_reason(changes: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null for valid changes.

    Updates that leave the status unchanged have nothing to record, so they are filtered out even if incomplete.
    """
    return changes.filter(f"NOT ({IS_STATUS_UNCHANGED})").withColumn(
        "reject_reason", expr(REJECT_REASON)
    )


def validate_messages(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split changes into valid and rejected rows. Rejected rows include their ``reject_reason``."""
    validated = with_reject_reason(changes)
    return validated.filter("reject_reason IS NULL").drop(
        "reject_reason"
    ), validated.filter("reject_reason IS NOT NULL")


def recordable_events(feed: DataFrame) -> DataFrame:
    """Return the events that produce a history row. Redelivered events are not deduplicated."""
    return validate_messages(message_changes(feed))[0]


def rejected_events(feed: DataFrame) -> DataFrame:
    """Return the events that fail validation, with all their columns and ``reject_reason``."""
    return validate_messages(message_changes(feed))[1]


def to_history(valid_changes: DataFrame) -> DataFrame:
    """Convert valid creates and status changes to history rows, keeping ``event_id``.

    Rows are timestamped with the event's first arrival time rather than processing time, so replays are deterministic.
    """
    return valid_changes.selectExpr(
        "event_id",
        "cnpj",
        "after.customer_id",
        "campaign_type",
        "after.sent_at",
        "after.status",
        "IF(op = 'update', before.status, NULL) AS previous_status",
        "coalesce(after.content, '') AS message_content",
        "coalesce(after.phone, '') AS phone",
        "IF(op = 'create', received_at, NULL) AS created_at",
        "IF(op = 'update', received_at, NULL) AS updated_at",
        f"struct(message_id, IF(op = 'create', '{CREATE_SOURCE}', '{STATUS_CHANGE_SOURCE}') AS source) AS metadata",
    )


def created_to_history(changes: DataFrame) -> DataFrame:
    """Convert the valid create events in ``changes`` to history rows."""
    return to_history(validate_messages(changes.filter("op = 'create'"))[0])


def status_change_to_history(changes: DataFrame) -> DataFrame:
    """Convert the valid status changes in ``changes`` to history rows."""
    return to_history(validate_messages(status_changes(changes))[0])
