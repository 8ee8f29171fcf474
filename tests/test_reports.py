"""Boundary tests for the reports, using small inputs with hand-computed results. Local midnight is 03:00 UTC."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import rows, values
from tests.tables import (
    OTHER_SHOP,
    at,
    make_cpf,
    customer,
    document,
    draw,
    make_change_event,
    make_log_entry,
    make_sale,
    make_tenant,
)


def test_attribution_window_is_exactly_168_hours(shop, run):
    sale_times = [
        "2025-02-01 12:00",
        "2025-02-01 12:00:00.000001",
        "2025-02-08 12:00",
        "2025-02-08 12:00:00.000001",
    ]
    shop.add(
        shop_customers=map(customer, range(4)),
        message_history=[
            make_log_entry(customer_id, "loyalty", "2025-02-01 12:00")
            for customer_id in (0, 1, 1, 2, 3, 9)
        ],
        shop_sales=[
            make_sale(customer_id, ts, f"{10**customer_id}.00")
            for customer_id, ts in enumerate(sale_times)
        ],
    )
    assert rows(
        run("campaign_conversion"), "n_sends", "n_converted", "conversion_rate"
    ) == [(5, 2, 0.4)]
    assert rows(run("revenue_attribution"), "campaign_type", "revenue") == [
        ("(none)", 1001),
        ("loyalty", 110),
    ]


def test_last_touch_attribution_breaks_ties_by_campaign_name(shop, run):
    sends = [
        ("birthday", "2025-02-26"),
        ("welcome", "2025-02-27"),
        ("Welcome", "2025-02-27"),
    ]
    shop.add(
        shop_customers=[customer(1, cpf=make_cpf(2)), customer(1)],
        message_history=[make_log_entry(1, *send) for send in sends],
        shop_sales=[
            make_sale(1, "2025-03-01 02:59"),
            make_sale(1, "2025-03-01 03:00", None),
            make_sale(2, "2025-03-01 03:00"),
        ],
    )
    assert rows(
        run("revenue_attribution"), "sale_month", "campaign_type", "revenue"
    ) == [
        (date(2025, 2, 1), "Welcome", 10),
        (date(2025, 3, 1), "(none)", 10),
        (date(2025, 3, 1), "Welcome", 0),
    ]


def test_cooldown_ends_after_day_30_and_is_not_reset_by_blocked_send(shop, run):
    send_times = ["2025-01-01 03:00", "2025-02-01 02:59", "2025-02-01 03:00"]
    shop.add(message_history=[make_log_entry(1, "loyalty", ts) for ts in send_times])
    assert rows(run("cooldown_replay"), "sent_at", "allowed", "blocked_by") == [
        (at(send_times[0]), True, None),
        (at(send_times[1]), False, at(send_times[0])),
        (at(send_times[2]), True, None),
    ]
    assert rows(run("cooldown_violations"), "sent_at", "days_apart") == [
        (at(send_times[1]), 30),
        (at(send_times[2]), 1),
    ]


def test_lifecycle_states_at_month_ends(shop, run):
    # On 31 December the first buyer has been inactive for 90 days and the second for 89.
    shop.add(
        shop_sales=[
            make_sale(1, "2024-10-02 12:00"),
            make_sale(2, "2024-10-03 12:00"),
            make_sale(1, "2025-01-31 12:00"),
        ]
    )
    shop.add(
        shop_sales=[make_sale(3, "2025-03-01 02:59"), make_sale(4, "2025-03-01 03:00")]
    )
    assert rows(
        run("buyer_lifecycle_monthly"),
        "month_end",
        "n_new",
        "n_active",
        "n_returned",
        "n_lapsed",
    ) == [
        (date(2024, 10, 31), 2, 0, 0, 0),
        (date(2024, 11, 30), 0, 2, 0, 0),
        (date(2024, 12, 31), 0, 1, 0, 1),
        (date(2025, 1, 31), 0, 0, 1, 1),
        (date(2025, 2, 28), 1, 1, 0, 1),
    ]


def test_rfm_scores_are_equal_for_ties_and_computed_per_business(shop, run):
    amounts = {1: "5.00", 2: "5.00", 3: "5.00", 4: "9.00"}
    shop.add(
        shop_sales=[
            make_sale(customer_id, "2025-03-01 12:00", amount)
            for customer_id, amount in amounts.items()
        ]
    )
    shop.add(
        shop_sales=[
            make_sale(1, "2025-03-16 02:59", None),
            make_sale(2, "2025-03-16 03:00"),
        ]
    )
    shop.add(shop_sales=[make_sale(5, "2025-01-01 12:00", cnpj=OTHER_SHOP)])
    scores = rows(
        run("rfm_scores"), "cpf", "recency_days", "r_score", "f_score", "m_score"
    )
    assert [row[1:] for row in scores] == [
        (0, 4, 4, 1),
        (14, 1, 1, 1),
        (14, 1, 1, 1),
        (14, 1, 1, 4),
        (73, 1, 1, 1),
    ]


def test_winback_episode_counts_sends_through_return_day(shop, run):
    days = ["2024-06-01", "2024-08-29", "2024-11-27"]
    shop.add(
        shop_customers=[customer(1)],
        shop_sales=[make_sale(1, f"{day} 12:00") for day in days],
        message_history=[
            make_log_entry(1, "reactivation", f"{day} 20:00") for day in days
        ],
    )
    assert rows(
        run("winback_episodes"), "last_day", "return_day", "days_away", "n_sends"
    ) == [
        (date(2024, 8, 29), date(2024, 11, 27), 90, 1),
        (date(2024, 11, 27), None, 108, 0),
    ]


def test_cohorts_and_trailing_revenue_use_local_dates(shop, run):
    shop.add(
        shop_sales=[
            make_sale(1, "2025-01-30 12:00", "1.00"),
            make_sale(2, "2025-02-01 02:59"),
        ]
    )
    shop.add(shop_sales=[make_sale(1, "2025-03-01 03:00", "100.00")])
    assert rows(
        run("cohort_retention"), "months_since", "cohort_size", "retention", "revenue"
    ) == [(0, 2, 1, 11), (2, 2, 0.5, 100)]
    assert rows(run("daily_sales"), "sale_day", "revenue_30d") == [
        (date(2025, 1, 30), 1),
        (date(2025, 1, 31), 11),
        (date(2025, 3, 1), 110),
    ]


def test_contact_pressure_uses_seven_calendar_day_window(shop, run):
    send_times = [
        "2025-01-01 03:00",
        "2025-01-08 02:59",
        "2025-01-08 03:00",
        "2025-01-08 03:00",
        "2025-01-15 03:00",
    ]
    shop.add(message_history=[make_log_entry(1, "promo", ts) for ts in send_times])
    assert rows(run("contact_pressure"), "n_sends", "peak_sends", "peak_day") == [
        (4, 2, date(2025, 1, 7))
    ]


def test_dead_phones_counts_only_failures_after_last_delivery(shop, run):
    messages_by_phone = {
        "1": [(1, "failed"), (2, "delivered"), (2, "failed"), (3, "failed")],
        "2": [(1, "delivered"), (2, "failed"), (3, "failed")],
    }
    shop.add(
        message_history=[
            make_log_entry(
                1, "promo", f"2025-01-0{day}", status, f"{phone}-{i}", phone=phone
            )
            for phone, messages in messages_by_phone.items()
            for i, (day, status) in enumerate(messages)
        ]
    )
    assert rows(run("dead_phones"), "phone", "n_failed", "failing_since") == [
        ("2", 2, at("2025-01-02"))
    ]


def test_missing_change_event_is_reported_as_sequence_gap(shop, run):
    shop.add(
        message_feed=[
            *[make_change_event(2, "update", document("sent"), document("delivered"))]
            * 2,
            make_change_event(1, "create", None, document("pending")),
            make_change_event(3, "delete", document("delivered"), None),
            make_change_event(4, "update", None, document(), message="m2"),
        ]
    )
    gaps = rows(
        run("feed_sequence_gaps"),
        "event_id",
        "problem",
        "expected_status",
        "found_status",
    )
    assert gaps == [
        (2, "broken_chain", "pending", "sent"),
        (4, "no_create", None, None),
    ]


def test_voucher_exclusion_looks_back_30_days_with_no_upper_bound(shop, run):
    sale_times = {1: "2025-02-13 02:59", 2: "2025-02-13 03:00", 3: "2025-04-01"}
    shop.add(
        shop_customers=[
            *map(customer, range(1, 6)),
            customer(6, cpf=None),
            customer(7, cpf=make_cpf(2), cnpj=OTHER_SHOP),
        ],
        shop_sales=[
            *(
                make_sale(customer_id, ts, payment_type="VOUCHER")
                for customer_id, ts in [*sale_times.items(), (2, "2025-03-01")]
            ),
            make_sale(4, "2025-03-01", payment_type="VOUCHER", status="FALHA"),
            make_sale(5, "2025-03-01", payment_type="voucher"),
        ],
    )
    assert values(run("recent_voucher_sales"), "cpf") == [
        make_cpf(2),
        make_cpf(2),
        make_cpf(3),
    ]
    assert values(run("recent_voucher_users"), "cpf") == [make_cpf(2), make_cpf(3)]
    assert values(run("exclude_voucher_users"), "customer_id") == [
        "1",
        "4",
        "5",
        "6",
        "7",
    ]


def test_customer_deduplication_orders_by_purchase_count_then_name_then_phone(
    shop, run
):
    shop.add(
        tenants=[make_tenant()],
        shop_sales=[
            make_sale(customer_id, "2025-03-01")
            for customer_id in (5, 6)
            for _ in range(customer_id)
        ],
        shop_customers=[
            *(
                customer(1, name=name, cpf=make_cpf(count))
                for name, count in [("Ana", 6), ("Zé", 5)]
            ),
            *(customer(5, name=name) for name in ("", None, "Ana")),
            *(
                customer(6, name=name, phone=phone)
                for name, phone in [("a", "1" * 11), ("Z", "3" * 11), ("Z", "2" * 11)]
            ),
        ],
    )
    assert rows(run("loyalty_campaign"), "customer_id", "name", "phone") == [
        ("1", "Zé", "5511900000001"),
        ("5", None, "5511900000001"),
        ("6", "Z", "55" + "2" * 11),
    ]


def test_lift_uses_first_holdout_assignment_and_rounds_half_away_from_zero(shop, run):
    shop.add(
        shop_customers=map(customer, range(5)),
        shop_sales=[
            make_sale(2, "2025-03-08 09:30", "0.01"),
            make_sale(1, "2025-03-01 09:30"),
        ],
        holdout_log=[
            draw(1, 1, False),
            draw(2, 1, True),
            draw(3, 2, True),
            draw(4, 99, True, "2025-03-08 09:30"),
            draw(5, 4, False, "2025-03-08 09:30:01"),
            draw(6, 2, False, campaign_type="welcome"),
        ],
    )
    assert [row[1:] for row in rows(run("campaign_lift"))] == [
        ("loyalty", 1, 2, 0, 0.5, -0.5, pytest.approx(0.125**0.5), Decimal("-0.01")),
        ("welcome", 1, 0, 1, None, None, None, None),
    ]


def test_activation_counts_returns_on_days_1_to_30_and_repeats_on_distinct_days(
    shop, run
):
    purchases = [
        (1, "01-01"),
        (1, "01-02"),
        (1, "01-02"),
        (2, "01-02"),
        (2, "01-31"),
        (3, "02-01"),
    ]
    shop.add(
        shop_customers=[
            customer(customer_id, registered="2025-01-01 03:00")
            for customer_id in (1, 2, 3)
        ],
        shop_sales=[
            make_sale(customer_id, f"2025-{day} 12:00")
            for customer_id, day in purchases
        ],
        message_history=[
            make_log_entry(customer_id, "welcome", "2025-01-02 09:30")
            for customer_id in (1, 1, 2)
        ],
    )
    count_cols = "n_customers", "n_returned", "n_repeated"
    assert rows(
        run("welcome_activation"), "registration_month", "welcomed", *count_cols
    ) == [
        (date(2025, 1, 1), False, 1, 0, 0),
        (date(2025, 1, 1), True, 2, 2, 1),
    ]


def test_censored_intervals_count_as_at_risk_but_not_returned(shop, run):
    # Intervals of 2 and 10 days end in a repeat purchase; two more of the same lengths are right-censored.
    purchases = [(1, 1), (1, 1), (1, 3), (1, 13), (2, 5), (2, 16)]
    shop.add(
        shop_sales=[
            make_sale(customer_id, f"2025-03-{day:02} 12:00")
            for customer_id, day in purchases
        ]
    )
    survival_curve = rows(
        run("time_to_return"), "idle_days", "n_at_risk", "n_returned", "still_away"
    )
    assert survival_curve == [(2, 4, 1, 0.75), (10, 2, 1, 0.375)]


def test_best_send_hour_ranks_by_distinct_days_not_purchase_count(shop, run):
    # One late-night purchase each on Monday and Wednesday, and three at noon on Tuesday (local time).
    shop.add(
        shop_sales=[
            make_sale(1, ts)
            for ts in [
                "2025-03-04 02:30",
                "2025-03-06 02:10",
                *["2025-03-04 15:00"] * 3,
            ]
        ]
    )
    assert rows(run("best_send_time"), "n_days", "best_weekday", "best_hour") == [
        (3, 1, 23)
    ]
