"""Tests for replaying campaigns over date ranges, including ranges that exceed a single 64-day bitmask."""

from datetime import date, timedelta

import pytest

from tests.compare import bag, rows
from tests.tables import customer, make_log_entry, make_sale
from washline.clock import DEFAULT_AS_OF, run_day
from washline.plans.audiences import select_audiences
from washline.plans.campaigns import STANDARD_CAMPAIGNS
from washline.plans.replay import audience_backfill_job, send_calendar_job
from washline.schemas import CAMPAIGN, RECIPIENT_KEY
from washline.sources.inputs import Inputs


def test_each_planned_send_starts_a_cooldown(spark, shop):
    shop.add(
        shop_customers=[
            customer(1),
            customer(2, "1990-05-17", "2025-05-17 12:00"),
            customer(3),
        ],
        shop_sales=[make_sale(1, "2024-10-01"), make_sale(3, "2025-03-20 12:00")],
        message_history=[make_log_entry(1, "reactivation", "2025-03-01 12:00")],
    )
    assert rows(
        send_calendar_job(spark, shop, days=130),
        "customer_id",
        "campaign_type",
        "send_date",
    ) == [
        ("1", "birthday", date(2025, 6, 1)),
        *(
            ("1", "reactivation", date(2025, 4, 1) + timedelta(days=31 * i))
            for i in range(4)
        ),
        ("2", "birthday", date(2025, 5, 17)),
        ("2", "welcome", date(2025, 5, 18)),
        ("3", "birthday", date(2025, 6, 1)),
        ("3", "reactivation", date(2025, 6, 18)),
        ("3", "reactivation", date(2025, 7, 19)),
    ]


@pytest.fixture(scope="module")
def backfilled(spark, messy):
    return audience_backfill_job(spark, messy, days=94)


@pytest.mark.parametrize("days_ago", [93, 30, 29, 0])
def test_backfill_matches_point_in_time_run(spark, messy, backfilled, days_ago):
    current_inputs = Inputs.of(spark, messy)
    as_of = DEFAULT_AS_OF - timedelta(days=days_ago)

    def make_as_of_reader(df, timestamp_col):
        return lambda: df.filter(
            df[timestamp_col].isNull() | (df[timestamp_col] < as_of)
        )

    as_of_inputs = current_inputs.reading(
        shop_customers=make_as_of_reader(current_inputs.customers(), "registered_ts"),
        shop_sales=make_as_of_reader(current_inputs.sales(), "sold_at"),
        message_history=make_as_of_reader(current_inputs.history(), "sent_at"),
    )
    recipients_df = (
        select_audiences(as_of_inputs, STANDARD_CAMPAIGNS, as_of)
        .select(*RECIPIENT_KEY)
        .dropna()
        .distinct()
    )
    actual_df = backfilled.filter(backfilled.run_date == run_day(as_of)).drop(
        "run_date"
    )
    assert bag(actual_df) == bag(recipients_df.groupBy(*CAMPAIGN).count()) != {}
