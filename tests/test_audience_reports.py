"""Audience reports match hand-computed results. The run date is 15 March 2025."""

from datetime import date

from tests.compare import rows
from tests.tables import OTHER_SHOP, customer, make_log_entry, make_sale, make_tenant


def make_purchases(customer_id, count=5):
    return [
        make_sale(customer_id, f"2025-01-{day:02} 12:00") for day in range(1, count + 1)
    ]


def test_each_funnel_step_excludes_one_customer_and_reports_reason(shop, run):
    shop.add(
        shop_customers=[
            *map(customer, (1, 1, 3, 4, 5)),
            customer(2, phone="12345-6789"),
        ],
        shop_sales=[
            row for customer_id in (1, 2, 3, 4) for row in make_purchases(customer_id)
        ]
        + make_purchases(5, count=4),
        message_history=[
            make_log_entry(customer_id, "loyalty", "2025-03-01 12:00")
            for customer_id in (2, 3)
        ],
    )
    shop.add(
        shop_sales=[
            make_sale(customer_id, "2025-03-02 12:00", payment_type="VOUCHER")
            for customer_id in (2, 3, 4)
        ]
    )
    step_columns = (
        "n_rows",
        "n_rule",
        "n_reachable",
        "n_unblocked",
        "n_selected",
        "n_targets",
    )
    assert rows(run("audience_funnel"), "campaign_type", *step_columns) == [
        ("birthday", 6, 0, 0, 0, 0, 0),
        ("loyalty", 6, 5, 4, 3, 2, 1),
        ("reactivation", 6, 0, 0, 0, 0, 0),
        ("welcome", 6, 0, 0, 0, 0, 0),
    ]
    reasons = rows(run("exclusion_reasons"), "customer_id", "reason")
    assert reasons == [("2", "no_phone"), ("3", "messaged"), ("4", "voucher")]


def test_overlap_counts_customer_only_in_exact_campaign_combination(shop, run):
    shop.add(
        tenants=[make_tenant(), make_tenant("t2", OTHER_SHOP)],
        shop_customers=[
            customer(customer_id, born="1990-03-15 12:00")
            for customer_id in (1, 2, 3, 3)
        ],
        shop_sales=make_purchases(1),
    )
    assert rows(
        run("audience_overlap"), "tenant_id", "campaigns", "n_campaigns", "n_customers"
    ) == [
        ("t1", "birthday", 1, 2),
        ("t1", "birthday+loyalty", 2, 1),
    ]


def test_threshold_and_cooldown_boundaries_are_inclusive(shop, run):
    # The customers have been inactive for 90 and 89 days; the first was messaged 30 days ago.
    shop.add(
        shop_customers=map(customer, (1, 2)),
        shop_sales=[make_sale(1, "2024-12-16 02:59"), make_sale(2, "2024-12-16 03:00")],
        message_history=[make_log_entry(1, "reactivation", "2025-02-13 03:00")],
    )
    sweep_rows = rows(run("threshold_sweep"), "threshold", "cooldown_days", "n_targets")
    assert len(sweep_rows) == 30
    assert [row for row in sweep_rows if row[-1]] == [
        (30, 15, 2),
        (30, 30, 1),
        (30, 60, 1),
        (60, 15, 2),
        (60, 30, 1),
        (60, 60, 1),
        (90, 15, 1),
    ]


def test_missed_welcomes_cover_registrations_before_yesterday_ignoring_dst(shop, run):
    registration_times = [
        "2025-03-14 02:59",
        "2025-03-14 03:00",
        "2018-01-10 02:30",
        "2025-01-01 12:00",
    ]
    shop.add(
        shop_customers=[
            customer(customer_id, registered=timestamp)
            for customer_id, timestamp in enumerate(registration_times)
        ],
        message_history=[
            make_log_entry(3, "welcome", None, "failed"),
            make_log_entry(0, "welcome", "2025-03-14", cnpj=OTHER_SHOP),
        ],
    )
    assert rows(
        run("missed_welcomes"), "customer_id", "registration_day", "days_late"
    ) == [
        ("0", date(2025, 3, 13), 1),
        ("2", date(2018, 1, 9), (date(2025, 3, 14) - date(2018, 1, 9)).days),
    ]


def test_retry_is_due_only_if_all_blocking_messages_failed(shop, run):
    recent_messages = [
        (1, "sent", "a"),
        (1, "failed", "a"),
        (2, "failed", "b"),
        (2, "delivered", "b"),
        (3, "failed", "c"),
        (3, "failed", None),
    ]
    shop.add(
        shop_customers=map(customer, (1, 2, 3, 4)),
        shop_sales=[
            row for customer_id in (1, 2, 3, 4) for row in make_purchases(customer_id)
        ],
        message_history=[
            make_log_entry(customer_id, "loyalty", "2025-03-01 12:00", *message)
            for customer_id, *message in recent_messages
        ],
    )
    shop.add(
        message_history=[
            make_log_entry(
                customer_id, "loyalty", "2024-06-01", "failed", f"old{customer_id}"
            )
            for customer_id in (1, 4)
        ]
    )
    assert rows(
        run("failed_send_retries"), "campaign_type", "customer_id", "n_failed"
    ) == [("loyalty", "1", 2)]


def test_eligibility_audit_uses_purchases_strictly_before_send(shop, run):
    shop.add(
        shop_customers=map(customer, (1, 2)),
        shop_sales=[*make_purchases(1), make_sale(2, "2024-10-03 12:00")],
        message_history=[
            make_log_entry(1, "loyalty", "2025-01-05 12:00"),
            make_log_entry(1, "loyalty", "2025-01-05 12:01"),
            make_log_entry(1, "birthday", "2025-01-05 12:01"),
            make_log_entry(2, "reactivation", "2025-01-01 02:59"),
            make_log_entry(2, "reactivation", "2025-01-01 03:00"),
            make_log_entry(9, "loyalty", "2025-01-05 12:00"),
        ],
    )
    assert rows(
        run("send_eligibility_audit"),
        "customer_id",
        "days_idle",
        "purchase_count",
        "verdict",
    ) == [
        ("1", 0, 5, "due"),
        ("1", 1, 4, "not_due"),
        ("2", 89, 0, "not_due"),
        ("2", 90, 0, "due"),
        ("9", None, 0, "no_buyer"),
    ]
