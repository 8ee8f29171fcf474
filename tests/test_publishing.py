"""Tests for the state of the targets table after publishing, including failures, crashes and reruns."""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.dataset as arrow_files
import pytest

from tests.compare import (
    assert_tables_equal,
    bag,
    rows,
    run_sql,
    read_latest_output,
    values,
)
from tests.faults import SimulatedCrash, stop_at
from tests.tables import (
    OTHER_SHOP,
    SHOP,
    customer,
    make_log_entry,
    make_request,
    make_sale,
    target,
    make_tenant,
)
from washline.catalog import get_job_sql
from washline.clock import DEFAULT_AS_OF
from washline.plans import export, publishing, snapshots
from washline.plans.publisher import CampaignPublishError, Publisher
from washline.plans.replay import audience_backfill_job
from washline.plans.run_report import RunReport
from washline.plans.storage import scan_business_tables_job
from washline.schemas import TARGET_KEY
from washline.sources.businesses import partition_by_business
from washline.sources.folders import Folder
from washline.sources.inputs import Inputs
from washline.sources.tables import DataLossError, Table
from washline.sources.workspace import Workspace


@pytest.fixture
def day(shop):
    """Tenant t1 has a birthday and a reactivation audience today; t2 has no audience, and t3 has no CNPJ."""
    return shop.add(
        tenants=[
            make_tenant("t1"),
            make_tenant("t2", OTHER_SHOP),
            make_tenant("t3", ""),
        ],
        shop_customers=[
            *(customer(customer_id, "1990-03-15") for customer_id in (1, 1, None)),
            customer(2),
        ],
        shop_sales=[make_sale(2, "2024-10-01")],
        stored_targets=[
            target("t1", "birthday", 1, status="failed", attempts=3),
            target("t1", "birthday", 8),
            target("t1", "reactivation", 7),
            target("t1", "welcome", 9),
            target("t2", "birthday", 4),
            target("t3", "birthday", 5),
        ],
    )


def table(spark, data, out):
    return Workspace.at(spark, data, out).inputs.stored_targets()


def keys(targets):
    return ["/".join(key) for key in rows(targets, *TARGET_KEY)]


def with_broken_sales(spark, data):
    inputs = Inputs.of(spark, data)
    return inputs.reading(
        shop_sales=lambda: inputs.sales().filter(
            "assert_true(amount < 0, 'bad block') IS NULL"
        )
    )


def test_campaign_overwrites_only_snapshots_with_an_audience(spark, day, out):
    publishing.birthday_campaign_job(spark, day, out_dir=out)
    first_run_rows = bag(table(spark, day, out))
    expected = [
        "t1/birthday/1",
        "t1/reactivation/7",
        "t1/welcome/9",
        "t2/birthday/4",
        "t3/birthday/5",
    ]
    assert keys(table(spark, day, out)) == expected
    assert rows(
        table(spark, day, out).filter("customer_id = '1'"), "status", "attempts"
    ) == [("pending", 0)]
    assert rows(
        read_latest_output(spark, out, "skipped_accounts"), "tenant_id", "outcome"
    ) == [("t3", "no_cnpj")]
    assert rows(
        read_latest_output(spark, out, "set_aside/birthday"), "name", "reason"
    ) == [("Cliente None", "no_id")]
    assert Path(out, "targets/tenant_id=t1/campaign_type=birthday").is_dir()

    publishing.birthday_campaign_job(spark, day, out_dir=out)
    assert bag(table(spark, day, out)) == first_run_rows


def test_clear_on_empty_preserves_skipped_tenants(spark, day):
    result_df = publishing.run_all_tenants_job(spark, day, on_empty="clear")
    assert keys(result_df) == ["t1/birthday/1", "t1/reactivation/2", "t3/birthday/5"]


def test_run_filtered_by_cnpj_leaves_other_businesses_unchanged(spark, day):
    result_df = publishing.run_all_tenants_job(
        spark, day, on_empty="clear", cnpjs=[OTHER_SHOP]
    )
    assert keys(result_df) == [
        "t1/birthday/1",
        "t1/birthday/8",
        "t1/reactivation/7",
        "t1/welcome/9",
        "t3/birthday/5",
    ]


def test_run_can_be_limited_to_single_tenant(spark, day, out):
    day.add(tenants=[make_tenant("t4")])
    result_df = publishing.run_requested_campaigns_job(
        spark, day, out_dir=out, tenant_id="t4", campaign="reactivation"
    )
    assert keys(result_df) == ["t4/reactivation/2"]
    assert len(keys(table(spark, day, out))) == 7


def test_unknown_tenant_is_reported_as_skipped(spark, day, out):
    assert publishing.welcome_campaign_job(
        spark, day, out_dir=out, tenant_id="T1"
    ).isEmpty()
    assert rows(
        read_latest_output(spark, out, "skipped_accounts"), "tenant_id", "outcome"
    ) == [("T1", "no_config")]


def test_invalid_requests_are_quarantined(spark, day, out):
    tenant_ids = [None, "nobody", "t3", "t1"]
    day.add(
        run_requests=[
            make_request(i, tenant_id, "birthday")
            for i, tenant_id in enumerate(tenant_ids)
        ]
    )
    assert keys(publishing.run_requested_campaigns_job(spark, day, out_dir=out)) == [
        "t1/birthday/1"
    ]
    rejected_requests = rows(
        read_latest_output(spark, out, "refused_requests"), "request_id", "outcome"
    )
    assert rejected_requests == [(0, "missing_id"), (1, "no_config"), (2, "no_cnpj")]


def test_failed_campaign_does_not_block_other_campaigns(spark, day, out):
    with pytest.raises(CampaignPublishError) as exc_info:
        publishing.run_all_tenants_job(
            spark, with_broken_sales(spark, day), out_dir=out
        )
    assert (
        "reactivation" in exc_info.value.errors
        and "birthday" not in exc_info.value.errors
    )
    assert keys(table(spark, day, out))[:2] == ["t1/birthday/1", "t1/reactivation/7"]


def test_restart_retries_only_failed_campaigns(spark, day, out):
    columns = ["campaign_type", "success", "n_found", "n_targets", "n_replaced"]
    predicate = "tenant_id = 't1' AND campaign_type IN ('birthday', 'reactivation')"
    report_df = publishing.publish_campaigns_job(
        spark, with_broken_sales(spark, day), out_dir=out
    ).filter(predicate)
    assert rows(report_df, *columns) == [
        ("birthday", True, 2, 1, 2),
        ("reactivation", False, 0, 0, 0),
    ]
    assert "bad block" in values(report_df, "error")[-1]

    report_df = publishing.publish_campaigns_job(spark, day, out_dir=out).filter(
        predicate
    )
    assert rows(report_df, *columns) == [
        ("birthday", True, 2, 1, 2),
        ("reactivation", True, 1, 1, 1),
    ]
    assert keys(table(spark, day, out))[:2] == ["t1/birthday/1", "t1/reactivation/2"]


def test_crash_before_reporting_preserves_replaced_counts(spark, day, out):
    with stop_at(RunReport, "record"), pytest.raises(SimulatedCrash):
        publishing.publish_campaigns_job(spark, day, out_dir=out)
    report_df = publishing.publish_campaigns_job(spark, day, out_dir=out)
    assert_tables_equal(report_df, run_sql(get_job_sql("publish_campaigns"), day))


@pytest.mark.parametrize("missing", ["_FILLING", "_FILLED"])
def test_run_recovers_from_crash_during_initial_load(spark, day, out, missing):
    Path(out, "targets").mkdir(parents=True)
    with stop_at(
        Folder, "mark", lambda folder, marker: marker == missing
    ), pytest.raises(SimulatedCrash):
        Workspace.at(spark, day, out).open_targets()
    assert_tables_equal(
        publishing.run_all_tenants_job(spark, day, out_dir=out),
        run_sql(get_job_sql("run_all_tenants"), day),
    )


def test_merge_preserves_send_state_after_crash_during_partition_overwrite(
    spark, day, out
):
    with stop_at(Table, "replace_partitions"), pytest.raises(SimulatedCrash):
        snapshots.merge_targets_job(spark, day, out_dir=out)
    # Simulate the worst-case crash: the old partition is deleted but its replacement is not yet committed.
    for file in Path(out, "targets/tenant_id=t1/campaign_type=birthday").iterdir():
        file.unlink()
    merged_df = snapshots.merge_targets_job(spark, day, out_dir=out)
    assert rows(merged_df.filter("customer_id = '1'"), "status", "attempts") == [
        ("failed", 3)
    ]
    assert_tables_equal(merged_df, run_sql(get_job_sql("merge_targets"), day))


def test_cleared_snapshot_stays_empty_until_republished(spark, day, out):
    day.add(
        run_requests=[
            make_request(1, "t1", "all"),
            make_request(2, "t2", "all", "2025-03-15 02:59"),
        ]
    )
    for _ in range(2):
        assert keys(snapshots.clear_targets_job(spark, day, out_dir=out)) == [
            "t2/birthday/4",
            "t3/birthday/5",
        ]
    publishing.birthday_campaign_job(spark, day, out_dir=out)
    summary_df = snapshots.scan_targets_job(spark, day, out_dir=out, tenant_id="t1")
    assert rows(summary_df, "campaign_type", "n_targets", "age_days") == [
        ("birthday", 1, 0)
    ]


def test_purge_is_idempotent(spark, day, out):
    purged_df = snapshots.purge_stale_targets_job(spark, day, out_dir=out)
    assert rows(purged_df, "customer_id", "reason") == [
        ("4", "empty_audience"),
        ("5", "no_cnpj"),
        ("9", "empty_audience"),
    ]
    assert snapshots.purge_stale_targets_job(spark, day, out_dir=out).isEmpty()
    assert keys(table(spark, day, out)) == [
        "t1/birthday/1",
        "t1/birthday/8",
        "t1/reactivation/7",
    ]


@pytest.mark.parametrize(
    "job",
    [
        snapshots.clear_targets_job,
        snapshots.purge_stale_targets_job,
        publishing.replace_targets_job,
    ],
)
def test_cleared_snapshot_is_empty_for_all_readers(spark, day, out, job):
    day.add(run_requests=[make_request(1, "t1", "all")])
    with stop_at(Table, "empty_partitions"), pytest.raises(
        (SimulatedCrash, CampaignPublishError)
    ):
        job(spark, day, out_dir=out)
    assert keys(spark.read.parquet(f"{out}/targets")) == keys(table(spark, day, out))
    job(spark, day, out_dir=out)
    arrow_table = arrow_files.dataset(f"{out}/targets", partitioning="hive").to_table()
    assert (
        keys(arrow_table)
        == keys(spark.read.parquet(f"{out}/targets"))
        == keys(table(spark, day, out))
    )
    assert "t1/welcome/9" not in keys(arrow_table)


@pytest.fixture
def two_businesses(day):
    """Extend `day` so that t2 has the same two audiences as t1 and both businesses have message history."""
    return day.add(
        shop_customers=[
            customer(1, "1990-03-15", cnpj=OTHER_SHOP),
            customer(2, cnpj=OTHER_SHOP),
        ],
        shop_sales=[make_sale(2, "2024-10-01", cnpj=OTHER_SHOP)],
        message_history=[
            make_log_entry(9, "birthday", "2025-03-15 08:00", cnpj=cnpj)
            for cnpj in (SHOP, OTHER_SHOP)
        ],
    )


# Functions that corrupt a file's bytes, keyed by corruption type.
CORRUPTIONS = {
    "emptied": lambda content: b"",
    "cut short": lambda content: content[:100],
    "garbled within": lambda content: content[:4] + b"\xff" * 60 + content[64:],
}


@pytest.mark.parametrize(
    "name, how, copied",
    [
        ("shop_sales", "emptied", True),
        ("message_history", "garbled within", True),
        ("shop_sales", "cut short", False),
    ],
)
def test_only_business_with_corrupt_file_fails_and_is_retried(
    spark, two_businesses, tmp_path, out, name, how, copied
):
    inputs = Inputs.of(spark, two_businesses)
    partition_root = Path(out, "by_business/v1")
    if copied:
        scan_business_tables_job(spark, inputs, out_dir=out)
    else:
        partition_by_business(
            inputs, Folder(spark, str(partition_root := tmp_path / "by_business"))
        )
        inputs = Inputs.of(spark, partition_root).reading(
            tenants=inputs.tenants, stored_targets=inputs.stored_targets
        )
    [file] = partition_root.glob(f"{name}.parquet/cnpj={SHOP}/part-*")
    original_bytes = file.read_bytes()
    file.write_bytes(CORRUPTIONS[how](original_bytes))

    report_df = publishing.publish_campaigns_job(spark, inputs, out_dir=out)
    failed = (
        ["loyalty", "reactivation"]
        if name == "shop_sales"
        else ["birthday", "loyalty", "reactivation", "welcome"]
    )
    assert rows(
        report_df.filter("error != 'no_cnpj'"), "tenant_id", "error", "campaign_type"
    ) == [("t1", "unreadable", campaign) for campaign in failed]
    assert {"t1/reactivation/7", "t2/birthday/1", "t2/reactivation/2"} <= set(
        keys(table(spark, inputs, out))
    )

    file.write_bytes(original_bytes)
    assert_tables_equal(
        publishing.publish_campaigns_job(spark, inputs, out_dir=out),
        run_sql(get_job_sql("publish_campaigns"), two_businesses),
    )
    attempts_df = RunReport(Workspace(inputs, out), DEFAULT_AS_OF).attempts()
    assert rows(attempts_df.filter("attempt = 2"), "tenant_id", "campaign_type") == [
        ("t1", campaign) for campaign in failed
    ]
    assert all(
        name in cause
        for cause in values(attempts_df.filter("error = 'unreadable'"), "cause")
    )
    assert keys(table(spark, inputs, out)) == keys(
        run_sql(get_job_sql("run_all_tenants"), two_businesses)
    )


def test_single_tenant_reads_partitioned_copy_unless_stale(spark, two_businesses, out):
    def list_sales_files():
        return (
            Publisher.for_accounts(
                Workspace.at(spark, two_businesses, out), DEFAULT_AS_OF, "t1"
            )
            .inputs.sales()
            .inputFiles()
        )

    scan_business_tables_job(spark, two_businesses, out_dir=out)
    [file] = list_sales_files()
    assert f"by_business/v1/shop_sales.parquet/cnpj={SHOP}/" in file
    two_businesses.add(shop_sales=[make_sale(2, "2025-03-14")])
    assert not any("by_business" in file for file in list_sales_files())


def test_custom_payload_is_preserved_across_runs_and_exported(spark, day, out):
    def make_rule(*payload_exprs):
        columns = ["cnpj", "id AS customer_id", "name", "phone", *payload_exprs]
        return (
            lambda inputs, campaign, as_of: inputs.customers()
            .filter("id = 1")
            .selectExpr(*columns)
        )

    custom_rule = make_rule(
        "' \"é\" ' AS `coupon.code`",
        "map('a', array(1.5D)) AS prices",
        "struct(true AS status, 7 AS name) AS data",
    )
    published_df = publishing.run_campaign_job(
        spark, day, out_dir=out, campaign="summer", rule=custom_rule
    )
    assert rows(published_df, "status", "data_status") == [("pending", True)]
    snapshots.merge_targets_job(spark, day, out_dir=out)
    documents = dict(
        rows(
            export.export_target_documents_job(spark, day, out_dir=out),
            "campaign_type",
            "document",
        )
    )
    assert json.loads(documents["summer"])["data"] == {
        "coupon.code": ' "é" ',
        "prices": {"a": [1.5]},
        "status": True,
        "name": 7,
    }
    assert json.loads(documents["reactivation"])["data"].keys() == {
        "lastPurchaseDate",
        "daysSinceLastPurchase",
    }
    with pytest.raises(ValueError, match="already stored"):
        publishing.run_campaign_job(
            spark, day, out_dir=out, campaign="winter", rule=make_rule("1 AS prices")
        )


def test_custom_rule_publishes_under_name_with_special_characters(spark, day, out):
    def select_all_customers(inputs, campaign, as_of):
        return inputs.customers().selectExpr(
            "cnpj", "id AS customer_id", "name", "phone", "3 AS purchase_count"
        )

    day.add(shop_customers=[customer(6, phone="123")])
    published_df = publishing.run_campaign_job(
        spark, day, out_dir=out, campaign="it's/summer", rule=select_all_customers
    )
    assert rows(published_df, "customer_id", "purchase_count") == [("1", 3), ("2", 3)]
    assert values(
        read_latest_output(spark, out, "set_aside/it%27s%2Fsummer"), "reason"
    ) == ["no_id", "short_phone"]
    assert len(keys(table(spark, day, out))) == 8


def test_exported_documents_round_trip_to_stored_targets(spark, messy, out):
    documents = rows(
        export.export_target_documents_job(spark, messy, out_dir=out),
        "path",
        "document",
    )
    expected = {}
    for row in messy.rows["stored_targets"]:
        payload = row["data"] or {}
        field_map = {
            "birthDate": "birth_date",
            "purchaseCount": "purchase_count",
            "totalSpent": "total_spent",
        }
        document_fields = {
            **{name: row[name] for name in ("name", "phone", "status", "attempts")},
            "customerId": row["customer_id"],
            "campaignType": row["campaign_type"],
            "createdAt": row["created_at"].isoformat(timespec="milliseconds") + "Z",
            "data": {
                key: payload[field]
                for key, field in field_map.items()
                if payload.get(field) is not None
            },
        }
        if row["status"] == "pending":
            path = "users/{tenant_id}/campaigns/{campaign_type}/targets/{customer_id}".format(
                **row
            )
            expected[path] = {
                name: value
                for name, value in document_fields.items()
                if value is not None
            }
    assert {
        path: json.loads(text, parse_float=Decimal) for path, text in documents
    } == expected
    files = Path(out, "target_documents/v1").glob("tenant_id=*/campaign_type=*/part-*")
    lines = [line.decode() for file in files for line in file.read_bytes().splitlines()]
    assert sorted(lines) == sorted(text for _, text in documents)


def test_export_replaces_previous_version_only_when_complete(
    spark, day, out, monkeypatch
):
    export_versions = Workspace.at(spark, day, out).versions("target_documents")
    export.export_target_documents_job(spark, day, out_dir=out)
    day.add(stored_targets=[target("t2", "loyalty", 6)])
    read_documents = export.read_documents
    with monkeypatch.context() as patch, pytest.raises(DataLossError):
        patch.setattr(
            export,
            "read_documents",
            lambda folder: read_documents(folder).filter("customerId != '8'"),
        )
        export.export_target_documents_job(spark, day, out_dir=out)
    assert read_documents(export_versions.latest()).count() == 5
    export.export_target_documents_job(spark, day, out_dir=out)
    assert read_documents(export_versions.latest()).count() == 6


def test_backfill_rerun_overwrites_only_requested_date(spark, day, out):
    assert audience_backfill_job(spark, day, out_dir=out, days=3).count() == 4
    day.add(shop_sales=[make_sale(2, "2025-03-01")])
    assert audience_backfill_job(
        spark, day, out_dir=out, as_of=DEFAULT_AS_OF - timedelta(days=1), days=1
    ).isEmpty()
    remaining_df = spark.read.parquet(f"{out}/audience_backfill").filter(
        "campaign_type IS DISTINCT FROM 'birthday'"
    )
    assert [run_date.day for run_date in values(remaining_df, "run_date")] == [13, 15]
