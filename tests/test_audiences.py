"""Audience selection for 15 March 2025 matches hand-computed results. Local midnight is 03:00 UTC."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.compare import bag, rows, values
from tests.tables import (
    OTHER_SHOP,
    SHOP,
    ShopDataset,
    make_cpf,
    customer,
    make_log_entry,
    make_sale,
    make_tenant,
)
from washline.clock import DEFAULT_AS_OF, day_start, run_day
from washline.operators.contacts import normalize_phones
from washline.plans import campaigns
from washline.plans.audiences import (
    loyalty_audience_job,
    run_all_campaigns,
    select_audiences,
)
from washline.plans.send_lists import order_by_purchases_job
from washline.sources.inputs import Inputs

OLD_TIMESTAMP = "2024-10-01 12:00"


def make_four_sales(customer_id):
    return [make_sale(customer_id, "2025-01-10 12:00")] * 4


def voucher(customer_id, sold_at, **overrides):
    return make_sale(customer_id, sold_at, payment_type="VOUCHER", **overrides)


# Case description -> (customer, sales, message history, campaign expected to select the customer).
CASES = {
    "birthday is read in UTC": (customer(1, "1990-03-15"), [], [], "birthday"),
    "birthday is not read locally": (customer(2, "1990-03-16 01:00"), [], [], None),
    "congratulated yesterday": (
        customer(3, "1990-03-15"),
        [],
        [make_log_entry(3, "birthday", "2025-03-15 02:59:59")],
        "birthday",
    ),
    "a failed message blocks": (
        customer(4, "1990-03-15"),
        [],
        [make_log_entry(4, "birthday", "2025-03-15 03:00", "failed")],
        None,
    ),
    "nine digits": (customer(5, "1990-03-15", phone="90000-0001"), [], [], None),
    "no phone": (customer(6, "1990-03-15", phone=None), [], [], None),
    "another campaign's message": (
        customer(7, "1990-03-15"),
        [],
        [make_log_entry(7, "loyalty", "2025-03-15 08:00")],
        "birthday",
    ),
    "first second of yesterday": (
        customer(10, registered="2025-03-14 03:00"),
        [],
        [],
        "welcome",
    ),
    "two days ago": (customer(11, registered="2025-03-14 02:59:59"), [], [], None),
    "last second of yesterday": (
        customer(12, registered="2025-03-15 02:59:59"),
        [],
        [],
        "welcome",
    ),
    "registered today": (customer(13, registered="2025-03-15 03:00"), [], [], None),
    "an undated welcome blocks": (
        customer(14, registered="2025-03-14 12:00"),
        [],
        [make_log_entry(14, "welcome", None)],
        None,
    ),
    "90 idle days": (
        customer(20),
        [make_sale(20, "2024-12-16 02:59:59")],
        [],
        "reactivation",
    ),
    "89 idle days": (customer(21), [make_sale(21, "2024-12-16 03:00")], [], None),
    "a failed sale is none": (
        customer(22),
        [make_sale(22, OLD_TIMESTAMP), make_sale(22, "2025-03-10", status="FALHA")],
        [],
        "reactivation",
    ),
    "message 30 days old": (
        customer(23),
        [make_sale(23, OLD_TIMESTAMP)],
        [make_log_entry(23, "reactivation", "2025-02-13 03:00")],
        None,
    ),
    "message 31 days old": (
        customer(24),
        [make_sale(24, OLD_TIMESTAMP)],
        [make_log_entry(24, "reactivation", "2025-02-13 02:59")],
        "reactivation",
    ),
    "never bought": (customer(25), [], [], None),
    "a future sale is the latest": (
        customer(26),
        [make_sale(26, OLD_TIMESTAMP), make_sale(26, "2025-03-20 12:00")],
        [],
        None,
    ),
    "an undated invitation is none": (
        customer(27),
        [make_sale(27, OLD_TIMESTAMP)],
        [make_log_entry(27, "reactivation", None)],
        "reactivation",
    ),
    "null tax numbers do not match": (
        customer(28, cpf=None),
        [make_sale(28, OLD_TIMESTAMP, cpf=None)],
        [],
        None,
    ),
    "a sale of another business": (
        customer(29),
        [make_sale(29, OLD_TIMESTAMP, cnpj=OTHER_SHOP)],
        [],
        None,
    ),
    "first second of the period": (
        customer(30),
        [*make_four_sales(30), make_sale(30, "2024-12-01 03:00")],
        [],
        "loyalty",
    ),
    "before the period": (
        customer(31),
        [*make_four_sales(31), make_sale(31, "2024-12-01 02:59:59")],
        [],
        None,
    ),
    "voucher 30 days old": (
        customer(32),
        [*make_four_sales(32), voucher(32, "2025-02-13 03:00")],
        [],
        None,
    ),
    "voucher 31 days old": (
        customer(33),
        [*make_four_sales(33), voucher(33, "2025-02-13 02:59:59")],
        [],
        "loyalty",
    ),
    "fifth sale tomorrow": (
        customer(34),
        [*make_four_sales(34), make_sale(34, "2025-03-16 03:00")],
        [],
        None,
    ),
    "fifth sale without amount": (
        customer(35),
        [*make_four_sales(35), make_sale(35, "2025-03-16 02:59:59", None)],
        [],
        "loyalty",
    ),
    "a failed voucher": (
        customer(36),
        [*make_four_sales(36) * 2, voucher(36, "2025-03-10", status="FALHA")],
        [],
        "loyalty",
    ),
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    customers, sales, history, _ = zip(*CASES.values())
    return ShopDataset(tmp_path_factory.mktemp("cases")).add(
        tenants=[make_tenant()],
        shop_customers=customers,
        shop_sales=sum(sales, []),
        message_history=sum(history, []),
    )


@pytest.fixture(scope="module")
def selected(spark, cases):
    return rows(
        run_all_campaigns(Inputs.of(spark, cases), DEFAULT_AS_OF),
        "customer_id",
        "campaign_type",
        "data",
    )


def ids(spark, shop, campaign, as_of=DEFAULT_AS_OF):
    return values(
        select_audiences(Inputs.of(spark, shop), [campaign], as_of), "customer_id"
    )


@pytest.mark.parametrize("case", CASES)
def test_selection_boundary_cases(selected, case):
    customer_row, _, _, expected_campaign = CASES[case]
    assert [
        campaign
        for customer_id, campaign, _ in selected
        if customer_id == str(customer_row["id"])
    ] == ([expected_campaign] if expected_campaign else [])


def test_payloads(selected):
    payloads = {customer_id: data for customer_id, _, data in selected}
    assert payloads["1"] == (
        "1990-03-15T00:00:00.000Z",
        "2024-01-10T12:00:00.000Z",
        None,
        None,
        None,
        None,
    )
    assert payloads["12"] == (None, "2025-03-15T02:59:59.000Z", None, None, None, None)
    assert payloads["20"] == (None, None, "2024-12-16T02:59:59.000Z", 90, None, None)
    assert payloads["35"] == (
        None,
        None,
        "2025-03-16T02:59:59.000Z",
        None,
        5,
        Decimal("40.00"),
    )


def test_send_order_is_purchase_count_descending_then_id(spark, cases):
    order = rows(order_by_purchases_job(spark, cases), "send_order", "customer_id")
    assert order == [(1, "36"), (2, "30"), (3, "33"), (4, "35")]


def test_thresholds_are_configurable(spark, cases):
    assert ids(spark, cases, campaigns.welcome(days=2)) == ["11"]
    assert ids(spark, cases, campaigns.loyalty(min_purchases=6)) == ["36"]
    assert ids(spark, cases, campaigns.reactivation(89, cooldown_days=29)) == [
        "20",
        "21",
        "22",
        "23",
        "24",
        "27",
    ]


def test_voucher_before_loyalty_period_still_excludes_customer(spark, shop):
    recent_sales = [make_sale(customer_id, "2025-03-10") for customer_id in (1, 2)] * 5
    shop.add(
        shop_customers=[customer(1), customer(2)],
        shop_sales=[*recent_sales, voucher(1, "2025-02-20")],
    )
    assert values(
        loyalty_audience_job(spark, shop, start=date(2025, 3, 1)), "customer_id"
    ) == ["2"]


def test_long_voucher_window_excludes_customer_from_reactivation(spark, shop):
    shop.add(
        shop_customers=[customer(1), customer(2)],
        shop_sales=[voucher(1, OLD_TIMESTAMP), make_sale(2, OLD_TIMESTAMP)],
    )
    assert ids(spark, shop, campaigns.reactivation(voucher_days=200)) == ["2"]


def test_leap_day_birthday_matches_only_in_leap_years(spark, shop):
    shop.add(shop_customers=[customer(1, "1992-02-29")])
    days = [(2024, 2, 29), (2025, 2, 28), (2025, 3, 1)]
    assert [
        ids(spark, shop, campaigns.birthday(), datetime(*day, 12, tzinfo=UTC))
        for day in days
    ] == [["1"], [], []]


def test_registration_date_ignores_dst(spark, shop):
    shop.add(shop_customers=[customer(1, registered="2018-01-15 02:30")])
    assert ids(
        spark, shop, campaigns.welcome(), datetime(2018, 1, 15, 12, tzinfo=UTC)
    ) == ["1"]


def test_customers_sharing_cpf_get_same_totals(spark, shop):
    shop.add(
        shop_customers=[customer(1), customer(2, cpf=make_cpf(1))],
        shop_sales=make_four_sales(1) * 2,
    )
    assert rows(loyalty_audience_job(spark, shop), "customer_id", "purchase_count") == [
        ("1", 8),
        ("2", 8),
    ]


def test_normalizes_valid_phones_and_rejects_invalid(spark, shop):
    expected = {
        "(11) 90000-0001": "5511900000001",
        "(21) 3000-0001": "5592130000001",
        "+55 11 90000-0001": "5511900000001",
        "011 90000-0001": "011900000001",
    }
    invalid_phones = [None, "", "90000-0001", "９" * 11]
    shop.add(
        shop_customers=[
            customer(1, phone=phone) for phone in [*expected, *invalid_phones]
        ]
    )
    valid_df, rejected_df = normalize_phones(Inputs.of(spark, shop).customers())
    assert dict(rows(valid_df, "raw_phone", "phone")) == expected
    assert values(rejected_df, "raw_phone") == invalid_phones


def test_businesses_are_isolated(spark, messy):
    inputs = Inputs.of(spark, messy)
    expected_df = run_all_campaigns(inputs, DEFAULT_AS_OF).filter("tenant_id = '007'")
    assert (
        bag(run_all_campaigns(inputs, DEFAULT_AS_OF, "007")) == bag(expected_df) != {}
    )


def test_rerun_is_empty_after_recording_all_sends(spark, messy):
    inputs = Inputs.of(spark, messy).of_businesses([SHOP])
    audience_df = select_audiences(
        inputs, campaigns.STANDARD_CAMPAIGNS, DEFAULT_AS_OF
    ).filter("customer_id IS NOT NULL")
    sent_df = audience_df.selectExpr(
        "cnpj",
        "campaign_type",
        "customer_id",
        "TIMESTAMP'2025-03-15 10:00:00Z' AS sent_at",
    )
    rerun_inputs = inputs.reading(
        message_history=lambda: inputs.history().unionByName(
            sent_df, allowMissingColumns=True
        )
    )
    assert not audience_df.isEmpty()
    assert run_all_campaigns(rerun_inputs, DEFAULT_AS_OF).isEmpty()


def test_business_day_starts_at_local_midnight_or_dst_transition():
    assert day_start(date(2025, 3, 15)) == datetime(2025, 3, 15, 3, tzinfo=UTC)
    assert day_start(date(2018, 1, 15)) == datetime(2018, 1, 15, 2, tzinfo=UTC)
    assert day_start(date(2018, 11, 4)) == datetime(2018, 11, 4, 3, tzinfo=UTC)
    assert run_day(datetime(2025, 3, 15, 2, 59, tzinfo=UTC)) == date(2025, 3, 14)


def test_run_day_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        run_day(datetime(2025, 3, 15))
