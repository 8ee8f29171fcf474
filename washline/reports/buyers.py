"""Buyer behaviour reports that provide a baseline for each business's campaigns and thresholds.

Every job first aggregates sales to one row per buyer, or per buyer and day or month. Each buyer's row count is then
bounded by the date range, so a hot key such as a shared counter CPF with a fifth of all sales does not cause skew.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    product,
    sequence,
    trunc,
)

from washline.clock import DEFAULT_AS_OF, day_start, run_day
from washline.functions.columns import money_sql, alias_expressions, partition_window
from washline.functions.dates import local_day, local_hour, local_month
from washline.operators.purchases import (
    INACTIVE_DAYS,
    IS_SUCCESSFUL,
    IS_VOUCHER,
    distinct_purchase_days,
    purchases,
    sales_through,
)
from washline.schemas import BUYER_KEY
from washline.sources.inputs import InputSource, Inputs


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales, buyers, voucher payments and revenue per business and day, with rolling 30-day revenue."""
    daily = (
        sales.filter("sold_at IS NOT NULL")
        .selectExpr("*", f"({IS_SUCCESSFUL}) IS TRUE AS paid")
        .groupBy("cnpj", local_day("sold_at").alias("sale_day"))
        .agg(
            *alias_expressions(
                n_sales="count_if(paid)",
                n_unsuccessful="count_if(NOT paid)",
                n_buyers="count(DISTINCT IF(paid, cpf, NULL))",
                n_voucher=f"count_if(paid AND {IS_VOUCHER})",
                revenue=money_sql("sum(IF(paid, amount, NULL))"),
            )
        )
    )
    rolling_revenue = "sum(revenue) OVER (PARTITION BY cnpj ORDER BY unix_date(sale_day) RANGE 29 PRECEDING)"
    return daily.selectExpr("*", f"{money_sql(rolling_revenue)} AS revenue_30d")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts defined by the month of first purchase."""
    monthly_spend = (
        purchases(sales)
        .groupBy(*BUYER_KEY, local_month("sold_at").alias("month"))
        .agg(*alias_expressions(spent="sum(amount)"))
        .withColumn("cohort_month", F.min("month").over(partition_window(BUYER_KEY)))
    )
    # Every cohort member buys in the first month, so the maximum monthly buyer count is the cohort size.
    return (
        monthly_spend.groupBy(
            "cnpj",
            "cohort_month",
            *alias_expressions(months_since="int(months_between(month, cohort_month))"),
        )
        .agg(*alias_expressions(n_buyers="count(*)", revenue=money_sql("sum(spent)")))
        .selectExpr(
            "*", "max(n_buyers) OVER (PARTITION BY cnpj, cohort_month) AS cohort_size"
        )
        .selectExpr(
            "* EXCEPT (revenue)", "n_buyers / cohort_size AS retention", "revenue"
        )
    )


def buyer_lifecycle_monthly(
    sales: DataFrame, as_of: datetime, lapse_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Count each business's new, active, returned and lapsed buyers at the end of every completed month.

    Only state transitions are computed per buyer. State totals are running sums of those transitions per business,
    which avoids generating a row for every month since a buyer lapsed.
    """
    this_month = run_day(as_of).replace(day=1)
    last_month = (this_month - timedelta(days=1)).replace(day=1)
    buyer_window = partition_window(BUYER_KEY).orderBy("month")
    buyer_months = (
        purchases(sales.filter(col("sold_at") < day_start(this_month)))
        .groupBy(*BUYER_KEY, local_month("sold_at").alias("month"))
        .agg(*alias_expressions(latest="max(sold_at)"))
        .withColumn(
            "lapse_month", trunc(date_add(local_day("latest"), lapse_days), "month")
        )
        .withColumn("previous_lapse", lag("lapse_month").over(buyer_window))
        .withColumn(
            "next_month", coalesce(lead("month").over(buyer_window), lit(this_month))
        )
    )
    transitions = buyer_months.selectExpr(
        "cnpj",
        """stack(2, month, CASE WHEN previous_lapse IS NULL THEN 'new' WHEN previous_lapse < month THEN 'return' END,
                    lapse_month, IF(lapse_month < next_month, 'lapse', NULL)) AS (month, move)""",
    ).filter("move IS NOT NULL")
    counts = transitions.groupBy("cnpj", "month").agg(
        *alias_expressions(
            new="count_if(move = 'new')",
            returns="count_if(move = 'return')",
            lapses="count_if(move = 'lapse')",
        )
    )
    return (
        counts.withColumn(
            "counted_in",
            explode(sequence("month", lit(last_month), expr("INTERVAL 1 MONTH"))),
        )
        .groupBy("cnpj", last_day("counted_in").alias("month_end"))
        .agg(
            *alias_expressions(
                n_new="sum(IF(month = counted_in, new, 0))",
                n_active="sum(IF(month = counted_in, 0, new + returns) - lapses)",
                n_returned="sum(IF(month = counted_in, returns, 0))",
                n_lapsed="sum(lapses - returns)",
            )
        )
    )


def active_buyers(
    sales: DataFrame, as_of: datetime, window_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Count distinct buyers over the trailing ``window_days`` days, per business and day through the run day.

    The count is exact and cheaper than merging ``window_days`` sketches for every day. A buyer cannot lapse between
    purchases within a block of ``window_days`` days, so the block's first and last purchases define an active
    interval. The daily count is the running sum of +1/-1 deltas at the interval boundaries.
    """
    tomorrow = lit(run_day(as_of, 1))
    active_intervals = (
        purchases(sales_through(sales, as_of))
        .select(*BUYER_KEY, local_day("sold_at").alias("day"))
        .groupBy(
            *BUYER_KEY,
            *alias_expressions(block=f"floor(unix_date(day) / {window_days})"),
        )
        .agg(
            *alias_expressions(
                first_day="min(day)", lapses_on=f"date_add(max(day), {window_days})"
            )
        )
    )
    begins_on = greatest(
        "first_day", lag("lapses_on").over(partition_window(BUYER_KEY).orderBy("block"))
    )
    deltas = (
        active_intervals.withColumn("begins_on", begins_on)
        .selectExpr("cnpj", "stack(2, begins_on, 1, lapses_on, -1) AS (day, step)")
        .filter(col("day") < tomorrow)
        .groupBy("cnpj", "day")
        .agg(*alias_expressions(step="sum(step)"))
    )
    business_window = partition_window(["cnpj"]).orderBy("day")
    running_totals = deltas.withColumns(
        {
            "n_active": F.sum("step").over(business_window),
            "next_day": coalesce(lead("day").over(business_window), tomorrow),
        }
    )
    day_offsets = "explode(sequence(0, datediff(next_day, day) - 1)) AS later_by"
    return (
        running_totals.filter("n_active > 0")
        .selectExpr("*", day_offsets)
        .selectExpr("cnpj", "date_add(day, later_by) AS active_day", "n_active")
    )


def time_to_return(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of buyers ``still_away`` after each number of inactive days.

    Every purchase day starts an interval. Intervals with no subsequent purchase are right-censored at the run day.
    """
    next_day = lead("day").over(partition_window(BUYER_KEY).orderBy("day"))
    intervals = distinct_purchase_days(sales_through(sales, as_of)).select(
        "cnpj",
        datediff(coalesce(next_day, lit(run_day(as_of))), "day").alias("idle_days"),
        next_day.isNotNull().alias("returned"),
    )
    duration_counts = intervals.groupBy("cnpj", "idle_days").agg(
        *alias_expressions(n_waits="count(*)", n_returned="count_if(returned)")
    )
    business_window = partition_window(["cnpj"])
    at_risk = (
        F.sum("n_waits")
        .over(business_window.orderBy(desc("idle_days")))
        .alias("n_at_risk")
    )
    return (
        duration_counts.select("cnpj", "idle_days", at_risk, "n_returned")
        .filter("n_returned > 0")
        .withColumn(
            "still_away",
            product(expr("1 - n_returned / n_at_risk")).over(
                business_window.orderBy("idle_days")
            ),
        )
    )


def best_send_time(sales: DataFrame) -> DataFrame:
    """Return each buyer's most frequent purchase weekday (1 is Monday) and hour.

    Frequency is measured in distinct purchase days. Ties resolve to the lowest value.
    """
    hours_by_day = (
        purchases(sales)
        .select(
            *BUYER_KEY,
            local_day("sold_at").alias("day"),
            local_hour("sold_at").alias("hour"),
        )
        .groupBy(*BUYER_KEY, "day")
        .agg(*alias_expressions(hour_bits="bit_or(shiftleft(1, hour))"))
    )
    weekday_counts = ", ".join(f"count_if(weekday = {weekday})" for weekday in range(7))
    hour_counts = ", ".join(f"sum(getbit(hour_bits, {hour}))" for hour in range(24))
    # Repartition first: a buyer's few narrow daily rows are cheaper to shuffle than 31 partial counts from every task.
    return (
        hours_by_day.repartition(*BUYER_KEY)
        .selectExpr("*", "weekday(day) AS weekday")
        .groupBy(*BUYER_KEY)
        .agg(
            *alias_expressions(
                n_days="count(*)",
                weekdays=f"array({weekday_counts})",
                hours=f"array({hour_counts})",
            )
        )
        .selectExpr(
            *BUYER_KEY,
            "n_days",
            "int(array_position(weekdays, array_max(weekdays))) AS best_weekday",
            "int(array_position(hours, array_max(hours))) - 1 AS best_hour",
        )
    )


def daily_sales_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report daily sales as a baseline for measuring campaign impact.

    Returns one row per business and day with successful and unsuccessful sales, buyers, voucher payments, revenue
    and rolling 30-day revenue.
    """
    return daily_sales(Inputs.of(spark, data).sales())


def cohort_retention_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report buyer retention by monthly acquisition cohort.

    Returns one row per business, cohort month and number of months since first purchase, with the retention rate
    and revenue.
    """
    return cohort_retention(Inputs.of(spark, data).sales())


def buyer_lifecycle_monthly_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report buyer counts by lifecycle state at the end of each completed month.

    Buyers are classified as new, active, returned or lapsed using the same 90-day threshold as the reactivation
    campaign. Returns one row per business and month.
    """
    return buyer_lifecycle_monthly(Inputs.of(spark, data).sales(), as_of)


def approx_active_buyers_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each business's active buyer count over time.

    Returns one row per business and day with the distinct buyers over the trailing 90 days. An approximation would
    suffice for charting, but the exact count is cheaper to compute.
    """
    return active_buyers(Inputs.of(spark, data).sales(), as_of)


def time_to_return_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the survival curve for time to next purchase.

    The point where the curve flattens indicates when to send a reactivation message. Returns one row per business
    and number of inactive days, with the share of buyers ``still_away``.
    """
    return time_to_return(Inputs.of(spark, data).sales(), as_of)


def best_send_time_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find each buyer's usual purchase time so that messages can be scheduled just before it.

    Returns one row per buyer with the most frequent weekday and hour in local time, and the number of purchase days
    observed.
    """
    return best_send_time(Inputs.of(spark, data).sales())
