"""Tests for the daily run's operational and data quality checks, with hand-computed expected values."""

from datetime import date

from tests.compare import rows
from tests.tables import (
    OTHER_SHOP,
    SHOP,
    at,
    customer,
    make_log_entry,
    make_request,
    make_sale,
    target,
    make_tenant,
)
from washline.quality.accounts import audit_accounts_job
from washline.quality.freshness import sales_freshness_job
from washline.quality.repairs import preview_key_repairs_job
from washline.reports.operations import run_coverage_job, screen_targets_job


def test_account_audit_flags_missing_shared_and_unmatched_cnpjs(spark, shop):
    formatted_cnpj = "00.000.000/0000-02"
    shop.add(
        tenants=[
            make_tenant("t1"),
            make_tenant("t2"),
            make_tenant("t3", formatted_cnpj),
            make_tenant("t4", None),
            make_tenant("t5", "3"),
        ],
        shop_customers=[
            customer(1),
            customer(2),
            customer(1, cnpj=OTHER_SHOP),
            customer(1, cnpj="3"),
        ],
    )
    assert rows(audit_accounts_job(spark, shop)) == [
        (None, OTHER_SHOP, "no_account", 1, None),
        ("t1", SHOP, "shared", 2, None),
        ("t2", SHOP, "shared", 2, None),
        ("t3", formatted_cnpj, "no_customers", 0, OTHER_SHOP),
        ("t4", None, "no_cnpj", 0, None),
        ("t5", "3", "ok", 1, None),
    ]


def test_sales_gap_is_flagged_as_stalled_only_for_high_volume_business(spark, shop):
    high_volume_sales = [make_sale(1, "2025-03-12 12:00")] * 140 + [
        make_sale(1, "2025-03-20")
    ]
    shop.add(
        shop_sales=[
            *high_volume_sales,
            make_sale(1, "2025-03-01 12:00", cnpj=OTHER_SHOP),
        ],
        shop_customers=[customer(1, cnpj="3")],
    )
    freshness_rows = rows(
        sales_freshness_job(spark, shop), "cnpj", "silent_days", "stalled"
    )
    assert freshness_rows == [
        (SHOP, 2, True),
        (OTHER_SHOP, 13, False),
        ("3", None, True),
    ]


def test_run_coverage_flags_day_without_request_as_missed(spark, shop):
    shop.add(
        tenants=[make_tenant()],
        shop_customers=[
            customer(1, "1990-03-13"),
            customer(2, "1990-03-14"),
            customer(3, "1990-03-14"),
        ],
        run_requests=[
            make_request(1, "t1", "all", "2025-03-14 02:59"),
            make_request(2, "t1", "welcome", "2025-03-14 09:30"),
        ],
    )
    assert rows(run_coverage_job(spark, shop)) == [
        ("t1", "birthday", date(2025, 3, 13), 1, 1, False),
        ("t1", "birthday", date(2025, 3, 14), 2, 0, True),
    ]


def test_screening_reports_suppression_reasons(spark, shop):
    undeliverable_phone = "5511900000009"
    shop.add(
        tenants=[make_tenant()],
        stored_targets=[
            target("gone", "loyalty", 1),
            target("t1", "loyalty", 2),
            target("t1", "loyalty", 3, created_at=at("2025-03-14 02:59")),
            target("t1", "loyalty", 4, phone=undeliverable_phone),
            target("t1", "loyalty", 5),
            target("t1", "loyalty", 6),
            target("t1", "loyalty", 7, status="sent"),
        ],
        message_history=[
            make_log_entry(2, "loyalty", "2025-03-14 09:30"),
            *(
                make_log_entry(
                    9,
                    "promo",
                    "2025-01-01",
                    "failed",
                    message_id,
                    phone=undeliverable_phone,
                )
                for message_id in ("m1", "m2")
            ),
            *(
                make_log_entry(5, "promo", sent_at)
                for sent_at in ("2025-03-09 03:00", "2025-03-14 10:00")
            ),
            *(
                make_log_entry(6, "promo", sent_at)
                for sent_at in (
                    "2025-03-09 02:59",
                    "2025-03-14 10:00",
                    "2025-03-14 10:00",
                )
            ),
        ],
    )
    verdicts = [
        verdict
        for _, verdict in rows(
            screen_targets_job(spark, shop), "customer_id", "verdict"
        )
    ]
    assert verdicts == [
        "no_business",
        "messaged",
        "expired",
        "dead_phone",
        "capped",
        "send",
    ]


def test_screening_enforces_cooldowns_and_counts_same_run_approvals(spark, shop):
    shop.add(
        tenants=[make_tenant("t1"), make_tenant("t2")],
        stored_targets=[
            target("t1", "welcome", 1),
            target("t1", "loyalty", 2),
            target("t1", "loyalty", 3),
            target("t2", "loyalty", 3),
            *(
                target("t1", campaign, 4)
                for campaign in ("birthday", "loyalty", "promo")
            ),
        ],
        message_history=[
            make_log_entry(1, "welcome", "2025-03-13 12:00"),
            make_log_entry(2, "loyalty", "2025-02-13 03:00"),
            make_log_entry(3, "loyalty", "2025-02-13 02:59"),
            make_log_entry(4, "welcome", "2025-03-12 12:00"),
        ],
    )
    verdicts = [
        row[-1]
        for row in rows(
            screen_targets_job(spark, shop),
            "customer_id",
            "campaign_type",
            "tenant_id",
            "verdict",
        )
    ]
    assert verdicts == [
        "cooldown",
        "cooldown",
        "send",
        "duplicate",
        "send",
        "capped",
        "capped",
    ]


def test_key_repair_preview_reports_audience_changes(spark, shop):
    old_sale_time = "2024-10-01 12:00"
    shop.add(
        shop_customers=[
            customer(1, cpf="000.000.000-01"),
            *map(customer, (0, 2, 3, 4)),
        ],
        shop_sales=[
            *(make_sale(customer_id, old_sale_time) for customer_id in range(5)),
            make_sale(2, "2025-03-01", cpf="000000000-02"),
        ],
        message_history=[
            make_log_entry(3, "reactivation", "2025-03-01", customer_id=" 003")
        ],
    )
    changes = rows(preview_key_repairs_job(spark, shop), "customer_id", "change")
    assert changes == [("0", "lost"), ("1", "gained"), ("2", "lost"), ("3", "lost")]
