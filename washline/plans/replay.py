"""Evaluate campaigns over a date range in one pass, to backfill past runs or forecast a send calendar.

Each table is read once, regardless of the range length. Sales are aggregated into successive buyer profiles, each
with a validity interval. The campaign rules are then evaluated per day within a task, and the resulting sets of days
are encoded as bitmasks with one bit per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    regexp_replace,
    sequence,
    unix_date,
    when,
)

from washline.clock import DEFAULT_AS_OF, day_start, run_day, to_business_time
from washline.functions.columns import (
    any_of,
    by_campaign,
    alias_expressions,
    partition_window,
)
from washline.functions.dates import local_day
from washline.operators.contacts import project_contacts, reachable_customers
from washline.operators.purchases import (
    IS_VOUCHER,
    LOYALTY_START,
    join_purchases,
    purchases,
)
from washline.operators.suppression import is_blocking
from washline.plans.audiences import match_rules
from washline.plans.campaigns import STANDARD_CAMPAIGNS, Campaign, cooldowns_by_campaign
from washline.schemas import (
    BUYER_KEY,
    CAMPAIGN,
    DATE,
    LONG,
    RECIPIENT_KEY,
    STRING,
    struct,
)
from washline.session import checkpoint_to_storage
from washline.sources.inputs import InputSource, Inputs
from washline.sources.tables import Table
from washline.sources.workspace import Workspace

BACKFILL_SCHEMA = struct(
    run_date=DATE, cnpj=STRING, campaign_type=STRING, n_targets=LONG
)

_WORD_BITS = 64


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` through ``last``.

    If ``run_time`` is set, each day's run sees only rows dated before that local time. Otherwise all rows are visible.
    """

    first: date
    last: date
    run_time: time | None = None

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError("a span needs at least one day")

    @classmethod
    def of_past_runs(cls, as_of: datetime, days: int) -> DateRange:
        """Return the range covering the last ``days`` daily runs, ending with the run at ``as_of``."""
        return cls(
            run_day(as_of, 1 - days), run_day(as_of), to_business_time(as_of).time()
        )

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    def seen_from(self, column: str) -> Column:
        """Return the first run date, from ``first`` on, when a row is visible. Undated rows are always visible."""
        if self.run_time is None:
            return lit(self.first)
        run_time_micros = (
            datetime.combine(date.min, self.run_time) - datetime.min
        ) // timedelta(microseconds=1)
        previous_run_date = local_day(
            f"timestamp_micros(unix_micros({column}) - {run_time_micros}L)"
        )
        return greatest(lit(self.first), date_add(previous_run_date, 1))

    @property
    def words(self) -> dict[str, date]:
        """The names of the 64-bit day bitmask columns, each mapped to the date of its least significant bit."""
        return {
            f"days_{i}": self.first + timedelta(days=i)
            for i in range(0, self.n_days, _WORD_BITS)
        }

    def day_set(self, first: Column, last: Column) -> dict[str, Column]:
        """Encode the days from ``first`` through ``last`` as a bitmask across the :attr:`words` columns."""

        def mask_from(day: Column, word_start: date) -> Column:
            shift = greatest(datediff(day, lit(word_start)), lit(0))
            return when(
                shift < _WORD_BITS, call_function("shiftleft", expr("-1L"), shift)
            ).otherwise(0)

        return {
            word: mask_from(first, word_start).bitwiseAND(
                bitwise_not(mask_from(date_add(last, 1), word_start))
            )
            for word, word_start in self.words.items()
        }


def profile_intervals(
    sales: DataFrame, date_range: DateRange, start: date = LOYALTY_START
) -> DataFrame:
    """Build each buyer's purchase profiles, valid ``from_day`` through ``to_day``, with at most one per day."""
    end_exclusive = lit(date_range.last + timedelta(days=1))
    effective_date = least(
        greatest(date_range.seen_from("sold_at"), local_day("sold_at")), end_exclusive
    )
    daily_totals = (
        purchases(sales)
        .withColumns(
            {
                "from_day": effective_date,
                "in_period": col("sold_at") >= day_start(start),
            }
        )
        .groupBy(*BUYER_KEY, "from_day")
        .agg(
            *alias_expressions(
                latest="max(sold_at)",
                latest_voucher=f"max(sold_at) FILTER (WHERE {IS_VOUCHER})",
                n_purchases="count_if(in_period)",
                spent="sum(amount) FILTER (WHERE in_period)",
            )
        )
    )
    running_window = partition_window(BUYER_KEY).orderBy("from_day")
    # A visible future-dated sale is the buyer's latest purchase, but does not count toward loyalty until its date.
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    visible_window = full_window if date_range.run_time is None else running_window
    return daily_totals.select(
        *BUYER_KEY,
        "from_day",
        date_sub(
            coalesce(lead("from_day").over(running_window), end_exclusive), 1
        ).alias("to_day"),
        F.max(local_day("latest")).over(visible_window).alias("last_purchase_day"),
        F.max(local_day("latest_voucher"))
        .over(visible_window)
        .alias("last_voucher_day"),
        F.sum("n_purchases").over(running_window).alias("purchase_count"),
        F.sum("spent").over(running_window).alias("total_spent"),
    ).filter("from_day <= to_day")


def buyer_eligible_days(
    sales: DataFrame, campaigns: Sequence[Campaign], date_range: DateRange
) -> DataFrame:
    """Return a bitmask per buyer and campaign of the days when the rule matches and no voucher exclusion applies.

    Computed before the join with customers, so the cost does not depend on how many of them share a tax ID.
    """
    daily = _explode_date_range(
        profile_intervals(sales, date_range), col("from_day"), col("to_day")
    ).selectExpr(
        "*",
        "datediff(today, last_purchase_day) AS days_since_last_purchase",
        "datediff(today, last_voucher_day) AS days_since_last_voucher",
    )
    matches = _matching_days(daily, campaigns, date_range)
    return matches.groupBy(*BUYER_KEY, "campaign_type").agg(
        *(bit_or(word).alias(word) for word in date_range.words)
    )


def eligible_days(
    inputs: Inputs, campaigns: Sequence[Campaign], date_range: DateRange
) -> DataFrame:
    """Return bitmasks of eligible days per campaign, ignoring message history. A customer may have several rows."""
    contacts = reachable_customers(
        project_contacts(inputs.customers().filter("id IS NOT NULL"))
    )
    visible_range = date_range.seen_from("registered_ts"), lit(date_range.last)
    matches = []
    if contact_campaigns := [
        campaign for campaign in campaigns if not campaign.needs_sales
    ]:
        matches.append(
            _matching_days(
                _explode_date_range(contacts, *visible_range),
                contact_campaigns,
                date_range,
            )
        )
    if sales_campaigns := [campaign for campaign in campaigns if campaign.needs_sales]:
        masks = {
            word: col(word).bitwiseAND(mask)
            for word, mask in date_range.day_set(*visible_range).items()
        }
        matches.append(
            join_purchases(
                contacts,
                buyer_eligible_days(inputs.sales(), sales_campaigns, date_range),
            ).withColumns(masks)
        )
    return reduce(
        DataFrame.unionByName,
        (df.select(*RECIPIENT_KEY, *date_range.words) for df in matches),
    )


def blocked_days(
    history: DataFrame, campaigns: Sequence[Campaign], date_range: DateRange
) -> DataFrame:
    """Return a bitmask of suppressed days for each message in the history that can still block its customer."""
    blocking = history.filter(
        is_blocking(cooldowns_by_campaign(campaigns), day_start(date_range.first))
    ).filter("customer_id IS NOT NULL")
    cooldown_end = date_add(
        local_day("sent_at"), by_campaign(cooldowns_by_campaign(campaigns)).cast("int")
    )
    masks = date_range.day_set(
        date_range.seen_from("sent_at"), coalesce(cooldown_end, lit(date_range.last))
    )
    return blocking.withColumns(masks).select(*RECIPIENT_KEY, *date_range.words)


def due_days(
    inputs: Inputs, campaigns: Sequence[Campaign], date_range: DateRange
) -> DataFrame:
    """Return the days on which an independent run would select each customer for each campaign.

    The ``due`` column is a bit string with a ``1`` or ``0`` for each day in the range.
    """
    eligible = eligible_days(inputs, campaigns, date_range).withColumn(
        "blocks", lit(False)
    )
    blocked = blocked_days(inputs.history(), campaigns, date_range).withColumn(
        "blocks", lit(True)
    )
    masks = {
        word: f"bit_or(IF(blocks, 0L, {word})) & ~bit_or(IF(blocks, {word}, 0L))"
        for word in date_range.words
    }
    bit_strings = ", ".join(
        f"rpad(reverse(bin({word})), {_WORD_BITS}, '0')" for word in date_range.words
    )
    return (
        eligible.unionByName(blocked)
        .groupBy(*RECIPIENT_KEY)
        .agg(*alias_expressions(**masks))
        .filter(any_of(col(word) != 0 for word in date_range.words))
        .selectExpr(*RECIPIENT_KEY, f"concat({bit_strings}) AS due")
    )


def audience_backfill(
    inputs: Inputs,
    date_range: DateRange,
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
) -> DataFrame:
    """Count the selected customers per run date, business and campaign, treating each run independently."""
    patterns = due_days(inputs, campaigns, date_range).groupBy(*CAMPAIGN, "due").count()
    return (
        _explode_due_days(patterns, date_range, "run_date")
        .groupBy("run_date", *CAMPAIGN)
        .agg(*alias_expressions(n_targets="sum(count)"))
    )


def send_calendar(
    inputs: Inputs,
    date_range: DateRange,
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
) -> DataFrame:
    """Forecast send dates per recipient, assuming every selected customer is messaged and starts a new cooldown."""
    cooldowns = {
        name: date_range.n_days if days is None else days
        for name, days in cooldowns_by_campaign(campaigns).items()
    }
    # Scanning left to right, each remaining due day zeroes out the days in its cooldown.
    send_bits = {
        name: regexp_replace("due", f"1.{{0,{days}}}", "1" + "0" * days)
        for name, days in cooldowns.items()
    }
    planned = due_days(inputs, campaigns, date_range).withColumn(
        "due", by_campaign(send_bits)
    )
    return _explode_due_days(planned, date_range, "send_date").select(
        "send_date", *RECIPIENT_KEY
    )


def audience_backfill_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Backfill audience sizes for the last ``days`` daily runs.

    Each run sees only rows dated before its own run time. Returns one row per date, business and campaign. The
    ``audience_backfill`` table is partitioned by date, so rerunning a date overwrites only that partition.
    """
    workspace = Workspace.at(spark, data, out_dir)
    date_range = DateRange.of_past_runs(as_of, days)
    table = Table(workspace.folder / "audience_backfill", BACKFILL_SCHEMA, ["run_date"])
    sizes = checkpoint_to_storage(audience_backfill(workspace.inputs, date_range))
    dates = spark.range(days).select(
        date_add(lit(date_range.first), col("id").cast("int")).alias("run_date")
    )
    table.replace_partitions(sizes)
    table.empty_partitions(dates.join(sizes, "run_date", "left_anti"))
    return table.read().filter(
        col("run_date").between(date_range.first, date_range.last)
    )


def send_calendar_job(
    spark: SparkSession,
    data: InputSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 60,
) -> DataFrame:
    """Forecast the individual messages to be sent over the next ``days`` days.

    Assumes that every selected customer is messaged, which starts their cooldown, and that no new customers or sales
    arrive. Returns one row per date, campaign and customer, starting today.
    """
    return send_calendar(
        Inputs.of(spark, data), DateRange(run_day(as_of), run_day(as_of, days - 1))
    )


def _explode_date_range(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode to one row per date (``today``) from ``first`` through ``last``, dropping rows with an empty range."""
    epoch_days = when(first <= last, sequence(unix_date(first), unix_date(last)))
    return df.withColumn("today", explode(epoch_days)).withColumn(
        "today", date_from_unix_date("today")
    )


def _matching_days(
    daily: DataFrame, campaigns: Sequence[Campaign], date_range: DateRange
) -> DataFrame:
    """Emit each row once per campaign it matches on ``today``, with that date encoded as a bitmask."""
    today = col("today")
    return (
        match_rules(daily, campaigns)
        .filter("NOT recent_voucher")
        .withColumns(date_range.day_set(today, today))
    )


def _explode_due_days(df: DataFrame, date_range: DateRange, name: str) -> DataFrame:
    """Explode to one row per set bit in ``due``, with the corresponding date in column ``name``."""
    days = df.selectExpr(
        "*",
        "explode(sequence(instr(due, '1') - 1, length(due) - instr(reverse(due), '1'))) AS nth",
    )
    return days.filter("substring(due, nth + 1, 1) = '1'").withColumn(
        name, date_add(lit(date_range.first), col("nth"))
    )
