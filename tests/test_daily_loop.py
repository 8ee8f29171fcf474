"""Multi-day pipeline tests: each day's targets are sent, and those messages and sales affect later runs."""

from datetime import timedelta
from itertools import count

import pytest

from tests.compare import rows, read_latest_output, values
from tests.faults import stop_at
from tests.tables import (
    ShopDataset,
    customer,
    document,
    make_change_event,
    make_sale,
    target,
    make_tenant,
)
from washline.clock import DEFAULT_AS_OF
from washline.plans.history import append_history_job, compact_history_job
from washline.plans.publisher import CampaignPublishError
from washline.sources.targets import TargetTable
from washline.sources.workspace import Workspace
from washline.streaming.daily import (
    ingest_then_publish_job,
    publish_incrementally_job,
    rekey_then_publish_job,
)


@pytest.mark.parametrize(
    "daily_run", [ingest_then_publish_job, publish_incrementally_job]
)
def test_targets_reflect_earlier_sends_and_sales_over_a_month(
    spark, shop, out, daily_run
):
    event_ids = count()

    def run_and_send(day_offset):
        run_time = DEFAULT_AS_OF + timedelta(days=day_offset)
        targets = rows(
            daily_run(spark, shop, out_dir=out, as_of=run_time),
            "customer_id",
            "campaign_type",
        )
        for (customer_id, campaign), event_id in zip(targets, event_ids):
            sent_doc = document(customer_id=customer_id, when=run_time)
            shop.add(
                message_feed=[
                    make_change_event(
                        event_id,
                        "create",
                        None,
                        sent_doc,
                        run_time,
                        f"m{event_id}",
                        campaign,
                    )
                ]
                * 2
            )
        return targets

    shop.add(
        tenants=[make_tenant()],
        shop_customers=[
            customer(1),
            customer(2),
            customer(3),
            customer(4, "1990-03-16"),
        ],
        shop_sales=[
            make_sale(1, "2024-10-01"),
            make_sale(2, "2024-10-01"),
            *[make_sale(3, "2025-03-01")] * 4,
            make_sale(3, "2025-03-17"),
        ],
    )
    assert run_and_send(0) == [("1", "reactivation"), ("2", "reactivation")]

    shop.add(
        shop_sales=[make_sale(2, "2025-03-15 18:00")],
        shop_customers=[customer(5, registered="2025-03-15 18:00")],
    )
    assert run_and_send(1) == [("3", "loyalty"), ("4", "birthday"), ("5", "welcome")]
    assert run_and_send(1) == []

    compact_history_job(spark, shop, out_dir=out)
    assert run_and_send(31) == [("1", "reactivation")]
    assert run_and_send(32) == [("3", "loyalty")]


@pytest.mark.parametrize(
    "daily_run", [ingest_then_publish_job, publish_incrementally_job]
)
def test_backfill_from_another_source_starts_cooldown(
    spark, shop, tmp_path, out, daily_run
):
    def make_sent_event(customer_id):
        return make_change_event(
            customer_id,
            "create",
            None,
            document("sent", str(customer_id)),
            message=f"m{customer_id}",
            campaign="reactivation",
        )

    customer_ids = (1, 2, 3)
    shop.add(
        tenants=[make_tenant()],
        shop_customers=map(customer, customer_ids),
        message_feed=[make_sent_event(1)],
    )
    shop.add(
        shop_sales=[
            make_sale(customer_id, "2024-10-01") for customer_id in customer_ids
        ]
    )
    assert values(daily_run(spark, shop, out_dir=out), "customer_id") == ["2", "3"]
    append_history_job(
        spark,
        ShopDataset(tmp_path / "archive").add(message_feed=[make_sent_event(2)]),
        out_dir=out,
    )
    assert values(
        daily_run(spark, shop, out_dir=out, as_of=DEFAULT_AS_OF + timedelta(days=1)),
        "customer_id",
    ) == ["3"]
    assert values(Workspace.at(spark, shop, out).history.read(), "customer_id") == [
        "1",
        "2",
    ]


@pytest.mark.parametrize("daily_run", [ingest_then_publish_job, rekey_then_publish_job])
def test_retry_with_dirty_input_returns_the_published_rows(spark, shop, out, daily_run):
    shop.add(tenants=[make_tenant("t1"), make_tenant("t2"), make_tenant("t3", None)])
    shop.add(
        stored_targets=[
            target("t1", "birthday", 8),
            target("t1", "welcome", 9, created_at=DEFAULT_AS_OF),
        ]
    )
    assert daily_run(spark, shop, out_dir=out).isEmpty()

    dirty_customers = [
        (1, {}),
        (1, {}),
        (1, {"name": None}),
        (2, {"cpf": None, "name": ""}),
        (3, {"phone": None}),
        (None, {}),
    ]
    sent_event = make_change_event(
        1, "create", None, document("sent", "4", DEFAULT_AS_OF), campaign="birthday"
    )
    shop.add(
        shop_customers=[
            customer(customer_id, "1990-03-15", **overrides)
            for customer_id, overrides in [*dirty_customers, (4, {})]
        ]
    )
    shop.add(message_feed=[sent_event, sent_event, make_change_event(2, "create")])
    with stop_at(TargetTable, "replace"), pytest.raises(CampaignPublishError):
        daily_run(spark, shop, out_dir=out)

    columns = ["tenant_id", "customer_id", "name"]
    new_targets = [("1", None), ("2", "")]
    expected = [(tenant_id, *row) for tenant_id in ("t1", "t2") for row in new_targets]
    assert rows(daily_run(spark, shop, out_dir=out), *columns) == expected
    stored_targets_df = Workspace.at(spark, shop, out).inputs.stored_targets()
    assert rows(stored_targets_df, *columns) == sorted(
        [*expected, ("t1", "9", "Cliente 9")]
    )
    assert values(
        read_latest_output(
            spark, out, "set_aside/birthday+welcome+reactivation+loyalty"
        ),
        "reason",
    ) == ["no_id"]
