"""Aggregate raw sales into per-buyer purchase metrics. A buyer is a tax number (CPF) within a business."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from washline.clock import day_start, end_of_run_day, run_day
from washline.functions.columns import money_sql, alias_expressions
from washline.functions.dates import local_day
from washline.operators.calendar import with_days_since
from washline.operators.skew import lookup
from washline.schemas import BUYER_KEY

# Point-of-sale codes for a successful sale and a voucher payment. Match exactly: other spellings mean something else.
IS_SUCCESSFUL = "status = 'SUCESSO'"
IS_VOUCHER = "payment_type = 'VOUCHER'"

# Default campaign thresholds.
LOYALTY_START = date(2024, 12, 1)
LOYALTY_PURCHASES = 5
INACTIVE_DAYS = 90
VOUCHER_DAYS = 30


def successful_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a successful payment."""
    return sales.filter(IS_SUCCESSFUL)


def purchases(sales: DataFrame) -> DataFrame:
    """Return successful sales that have a buyer and a timestamp.

    Duplicate rows are kept because a buyer can pay for two machines at once.
    """
    return successful_sales(sales).filter("cpf IS NOT NULL AND sold_at IS NOT NULL")


def sales_since(sales: DataFrame, start_date: date) -> DataFrame:
    """Return sales on or after the given business day."""
    return sales.filter(col("sold_at") >= day_start(start_date))


def sales_through(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Return sales up to and including the run date."""
    return sales.filter(col("sold_at") < end_of_run_day(as_of))


def in_period(as_of: datetime, start_date: date = LOYALTY_START) -> Column:
    """Return whether a sale falls between ``start_date`` and the run date, inclusive."""
    sold_at = col("sold_at")
    return (sold_at >= day_start(start_date)) & (sold_at < end_of_run_day(as_of))


def sales_in_period(
    sales: DataFrame, as_of: datetime, start_date: date = LOYALTY_START
) -> DataFrame:
    """Return sales in the loyalty period, from ``start_date`` to the run date, inclusive."""
    return sales.filter(in_period(as_of, start_date))


def recent_voucher_sales(
    sales: DataFrame, as_of: datetime, lookback_days: int = VOUCHER_DAYS
) -> DataFrame:
    """Return successful voucher payments since ``lookback_days`` before the run date, including future-dated ones."""
    return sales_since(
        successful_sales(sales).filter(IS_VOUCHER), run_day(as_of, -lookback_days)
    )


def recent_voucher_users(
    sales: DataFrame, as_of: datetime, lookback_days: int = VOUCHER_DAYS
) -> DataFrame:
    """Return the distinct buyers in :func:`recent_voucher_sales`."""
    return (
        recent_voucher_sales(purchases(sales), as_of, lookback_days)
        .select(*BUYER_KEY)
        .distinct()
    )


def distinct_purchase_days(sales: DataFrame) -> DataFrame:
    """Return one row per buyer and purchase ``day``. This bounds the rows per buyer, so windows are safe from skew."""
    return (
        purchases(sales)
        .select(*BUYER_KEY, local_day("sold_at").alias("day"))
        .distinct()
    )


def purchase_profile(
    sales: DataFrame, as_of: datetime, start_date: date = LOYALTY_START
) -> DataFrame:
    """Compute all per-buyer campaign metrics in a single pass over the sales.

    The latest purchase and latest voucher payment cover all time, including future-dated sales, and each has its
    age in days. Count, spend and ``period_last_ts`` cover the loyalty period; spend is null if there are no amounts.
    """
    totals = (
        purchases(sales)
        .withColumn("in_period", in_period(as_of, start_date))
        .groupBy(*BUYER_KEY)
        .agg(
            *alias_expressions(
                last_purchase_ts="max(sold_at)",
                last_voucher_ts=f"max(sold_at) FILTER (WHERE {IS_VOUCHER})",
                purchase_count="count_if(in_period)",
                total_spent="sum(amount) FILTER (WHERE in_period)",
                period_last_ts="max(sold_at) FILTER (WHERE in_period)",
            )
        )
    )
    return with_purchase_ages(totals, as_of)


def with_purchase_ages(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Add the age in days of each buyer's latest purchase and latest voucher payment."""
    age_columns = {
        "days_since_last_purchase": "last_purchase_ts",
        "days_since_last_voucher": "last_voucher_ts",
    }
    return with_days_since(totals, age_columns, as_of)


def purchase_recency(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Return each buyer's latest purchase timestamp and its age in days."""
    return purchase_profile(sales, as_of).select(
        *BUYER_KEY, "last_purchase_ts", "days_since_last_purchase"
    )


def purchase_stats(
    sales: DataFrame, as_of: datetime, start_date: date = LOYALTY_START
) -> DataFrame:
    """Return the purchase count, spend and latest purchase of each buyer who purchased in the loyalty period."""
    profile = purchase_profile(
        sales_in_period(sales, as_of, start_date), as_of, start_date
    )
    return profile.selectExpr(
        *BUYER_KEY,
        "purchase_count",
        "total_spent",
        "period_last_ts AS last_purchase_ts",
    )


def lifetime_totals(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Return each buyer's recency, frequency and spend (RFM) over all purchases through the run date."""
    totals = (
        purchases(sales_through(sales, as_of))
        .groupBy(*BUYER_KEY)
        .agg(
            *alias_expressions(
                last_purchase_ts="max(sold_at)",
                purchase_count="count(*)",
                total_spent=money_sql("sum(amount)"),
            )
        )
    )
    with_recency = with_days_since(totals, {"recency_days": "last_purchase_ts"}, as_of)
    return with_recency.selectExpr(
        *BUYER_KEY, "int(recency_days) AS recency_days", "purchase_count", "total_spent"
    )


def is_inactive(min_days: int = INACTIVE_DAYS) -> Column:
    """Return whether a buyer's latest purchase is at least ``min_days`` old."""
    return expr(f"days_since_last_purchase >= {min_days}")


def is_frequent(min_purchases: int = LOYALTY_PURCHASES) -> Column:
    """Return whether a buyer made at least ``min_purchases`` purchases in the loyalty period."""
    return expr(f"purchase_count >= {min_purchases}")


def has_used_voucher(lookback_days: int = VOUCHER_DAYS) -> Column:
    """Return whether a buyer's latest voucher payment is at most ``lookback_days`` old. Never null."""
    return expr(f"(days_since_last_voucher <= {lookback_days}) IS TRUE")


def inactive_buyers(recency: DataFrame, min_days: int = INACTIVE_DAYS) -> DataFrame:
    """Return buyers inactive for at least ``min_days``. Customers who never purchased are not included."""
    return recency.filter(is_inactive(min_days))


def frequent_buyers(
    stats: DataFrame, min_purchases: int = LOYALTY_PURCHASES
) -> DataFrame:
    """Return buyers with enough purchases to qualify for a loyalty message."""
    return stats.filter(is_frequent(min_purchases))


def join_purchases(
    customers: DataFrame, buyer_metrics: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join customers to per-buyer metrics. Customers who share a CPF each get its full totals."""
    return lookup(customers, buyer_metrics, BUYER_KEY, how)


def exclude_voucher_users(customers: DataFrame, voucher_users: DataFrame) -> DataFrame:
    """Exclude customers whose CPF is in ``voucher_users``. Customers with a null CPF are always kept."""
    return lookup(customers, voucher_users, BUYER_KEY, "left_anti")
