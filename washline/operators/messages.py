"""Send-level and message-level views of the history, which holds multiple rows per send, including duplicates.

A *send* is one campaign contacting one customer at one timestamp; a retry is a separate send. A *message* groups all
rows that share a message id within a campaign, regardless of the number of attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from washline.functions.columns import money_sql, alias_expressions
from washline.functions.dates import add_hours
from washline.operators.contacts import customer_identities
from washline.operators.running import as_of_join, earlier, next_value
from washline.operators.skew import lookup
from washline.schemas import BUYER_KEY, CUSTOMER_KEY, MESSAGE_KEY, SEND_KEY
from washline.session import checkpoint_to_storage

# When a history row was written.
LOGGED_AT = "coalesce(updated_at, created_at)"

# Attribution window: a purchase counts as a response if it occurs within a week after the send.
RESPONSE_HOURS = 168


def in_response_window(later_col: str, earlier_col: str) -> Column:
    """Return whether ``later_col`` is at most ``RESPONSE_HOURS`` after ``earlier_col``."""
    return col(later_col) <= add_hours(earlier_col, RESPONSE_HOURS)


def response_week(column: str) -> Column:
    """Return a timestamp's 168-hour bucket index. A response falls in the same bucket as its send or in the next."""
    return expr(f"floor(unix_seconds({column}) / {RESPONSE_HOURS * 3600})")


def project_sends(history: DataFrame) -> DataFrame:
    """Select the send key of each history row, keeping duplicates. Rows without a customer or send time are dropped."""
    return history.filter("customer_id IS NOT NULL AND sent_at IS NOT NULL").select(
        *SEND_KEY
    )


def distinct_sends(history: DataFrame) -> DataFrame:
    """Return deduplicated sends, regardless of status."""
    return project_sends(history).distinct()


def with_buyer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ``cpf`` to each row; null if the customer is unknown or has no CPF."""
    return lookup(
        df,
        customer_identities(customers).select(*CUSTOMER_KEY, "cpf"),
        CUSTOMER_KEY,
        "left",
    )


def buyer_sends(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Return distinct sends with the buyer's nullable ``cpf``, checkpointed for joining with purchases."""
    return checkpoint_to_storage(with_buyer(distinct_sends(history), customers))


def purchases_after(sends: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add purchase metrics for the week after ``sent_at``. Rows in ``sends`` must be distinct and have a buyer.

    ``n_purchases`` and ``revenue`` are the buyer's running totals at the end of the window minus those at the start.
    ``first_purchase_at`` is the buyer's next purchase, even if it falls outside the window.
    """
    window_bounds = sends.withColumn(
        "closes_at", add_hours("sent_at", RESPONSE_HOURS)
    ).selectExpr(
        *sends.columns, "stack(2, sent_at, -1, closes_at, 1) AS (taken_at, sign)"
    )
    running_totals = as_of_join(
        window_bounds,
        purchases,
        BUYER_KEY,
        ("taken_at", "sold_at"),
        ties="earlier",
        count=earlier("sum", "1L"),
        spent=earlier("sum", "amount"),
        next_purchase=next_value("sold_at"),
    )
    return running_totals.groupBy(*sends.columns).agg(
        *alias_expressions(
            first_purchase_at="min(next_purchase)",
            n_purchases="coalesce(sum(sign * count), 0)",
            revenue=money_sql("sum(IF(sign > 0, spent, -spent))"),
        )
    )


def message_rows(history: DataFrame) -> DataFrame:
    """Return the history rows that have a message id, with ``message_id`` as a top-level column."""
    return history.filter("metadata.message_id IS NOT NULL").selectExpr(
        "*", "metadata.message_id"
    )


def messages(history: DataFrame) -> DataFrame:
    """Aggregate to one row per message, with its earliest send time, phone number, delivery time and ``outcome``.

    The outcome is ``delivered`` if any row has that status, else ``failed`` if any row has that status, else
    ``open``. It is independent of row order, which the log does not preserve.
    """
    return (
        message_rows(history)
        .groupBy(*MESSAGE_KEY)
        .agg(
            *alias_expressions(
                sent_at="min(sent_at)",
                phone="min(nullif(phone, ''))",
                delivered_at="min(updated_at) FILTER (WHERE status = 'delivered')",
                ever_failed="bool_or(status <=> 'failed')",
                outcome="""CASE WHEN bool_or(status <=> 'delivered') THEN 'delivered'
                                WHEN bool_or(status <=> 'failed') THEN 'failed' ELSE 'open' END""",
            )
        )
    )
