"""Tests for converting change events to history rows, and for the batch jobs that append to and rewrite the history."""

import shutil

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
    ShopDataset,
    at,
    customer,
    document,
    make_change_event,
    make_log_entry,
    make_tenant,
)
from washline.catalog import get_job_sql
from washline.operators.feed import recordable_events, rejected_events, to_history
from washline.plans import history as jobs
from washline.plans.audiences import run_all_campaigns_job
from washline.schemas import FEED_SCHEMA
from washline.sources.history import HistoryTable
from washline.sources.inputs import Inputs
from washline.sources.tables import DataLossError, Table
from washline.sources.workspace import Workspace
from washline.streaming.daily import ingest_then_publish_job, rekey_then_publish_job
from washline.streaming.history import record_history_job, stream_history_once_job

# Case name -> (op, before, after, expected outcome). The outcome is "recorded", a reject reason, or None if ignored.
CASES = {
    "create": ("create", None, document(), "recorded"),
    "create with a blank as customer": (
        "create",
        None,
        document(customer_id=" "),
        "recorded",
    ),
    "create with empty status": ("create", None, document(""), "no_status"),
    "create without customer": (
        "create",
        None,
        document(customer_id=None),
        "no_customer",
    ),
    "create without time": ("create", None, document(when=None), "no_sent_at"),
    "create without document": ("create", None, None, "no_customer"),
    "change backwards": ("update", document("delivered"), document("sent"), "recorded"),
    "change from null": ("update", None, document(), "recorded"),
    "change to null": ("update", document(), document(None), "recorded"),
    "change without customer": (
        "update",
        document(),
        document("failed", customer_id=None),
        "recorded",
    ),
    "change without time": (
        "update",
        document(),
        document("failed", when=None),
        "no_sent_at",
    ),
    "same status without time": ("update", document(), document(when=None), None),
    "delete": ("delete", document(), None, None),
}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    events = [
        make_change_event(event_id, op, before, after)
        for event_id, (op, before, after, _) in enumerate(CASES.values())
    ]
    return Inputs.of(
        spark, ShopDataset(tmp_path_factory.mktemp("events")).add(message_feed=events)
    ).feed()


@pytest.fixture(scope="module")
def outcomes(feed):
    recorded = dict.fromkeys(values(recordable_events(feed), "event_id"), "recorded")
    return recorded | dict(rows(rejected_events(feed), "event_id", "reject_reason"))


@pytest.mark.parametrize("case", CASES)
def test_event_is_recorded_rejected_or_ignored(outcomes, case):
    assert outcomes.get(list(CASES).index(case)) == CASES[case][-1]


def test_maps_create_and_update_events_to_history_rows(feed):
    history_df = to_history(
        recordable_events(feed.filter("event_id IN (0, 6)"))
    ).selectExpr(
        "previous_status",
        "message_content",
        "phone",
        "created_at IS NULL",
        "updated_at IS NULL",
        "metadata",
    )
    assert rows(history_df) == [
        (None, "", "", False, True, ("m1", "cloud-function")),
        ("delivered", "", "", True, False, ("m1", "status-update")),
    ]


def test_resuming_partial_backfill_is_idempotent(spark, messy, out):
    inputs = Inputs.of(spark, messy)
    history = Workspace(inputs, out).history
    missing_df = jobs.find_missing_history(inputs.feed(), inputs.history())
    history.append(missing_df.filter("event_id < 250"))
    appended_df = jobs.append_history_job(spark, messy, out_dir=out)
    assert values(appended_df, "event_id") == values(
        missing_df.filter("event_id >= 250"), "event_id"
    )
    assert bag(history.read()) == bag(inputs.history()) + bag(
        missing_df.drop("event_id")
    )
    assert jobs.append_history_job(spark, messy, out_dir=out).isEmpty()
    assert bag(
        read_latest_output(spark, out, "rejected_events"), *FEED_SCHEMA.names
    ) == bag(rejected_events(inputs.feed()), *FEED_SCHEMA.names)


def test_compaction_is_idempotent_and_preserves_audiences(spark, messy, out):
    for _ in range(2):
        assert_tables_equal(
            jobs.compact_history_job(spark, messy, out_dir=out),
            run_sql(get_job_sql("compact_history"), messy),
        )
    compacted_inputs = Workspace.at(spark, messy, out).inputs
    assert compacted_inputs.history().count() < len(messy.rows["message_history"])
    assert_tables_equal(
        run_all_campaigns_job(spark, compacted_inputs),
        run_sql(get_job_sql("run_all_campaigns"), messy),
    )


def test_compaction_merges_streamed_files_between_micro_batches(spark, shop, out):
    history = Workspace.at(spark, shop, out).history

    def ingest_duplicated_event(event_id):
        shop.add(
            message_feed=[
                make_change_event(
                    event_id, "create", None, document(customer_id=str(event_id))
                )
            ]
            * 2
        )
        record_history_job(spark, shop, out_dir=out)

    shop.add(message_history=[make_log_entry(0, "loyalty", "2025-01-01")])
    for event_id in (1, 2, 3):
        ingest_duplicated_event(event_id)
        assert [
            file.split("/")[-4]
            for file in history.read().inputFiles()
            if "/streamed/" in file
        ] == [f"batch={event_id - 1}"]
        compacted_rows = rows(
            jobs.compact_history_job(spark, shop, out_dir=out),
            "customer_id",
            "n_copies",
        )
        assert (
            compacted_rows == [("0", 1), ("1", 2), ("2", 2), ("3", 2)][: event_id + 1]
        )
        # Simulate a retention policy deleting the batch after compaction.
        shutil.rmtree(f"{out}/history/streamed/batch={event_id - 1}")
    assert values(history.read(), "customer_id") == ["0", "1", "2", "3"]
    assert not any("/streamed/" in file for file in history.read().inputFiles())


@pytest.mark.parametrize(
    "job",
    [
        record_history_job,
        stream_history_once_job,
        ingest_then_publish_job,
        jobs.append_history_job,
    ],
)
def test_keys_unsafe_for_partition_paths_are_recorded_verbatim(spark, shop, out, job):
    keys = [
        (SHOP, "x" * 300),
        ("ç" * 300, "loyalty"),
        (SHOP, "__HIVE_DEFAULT_PARTITION__"),
        ("~a\0", ".."),
        (SHOP, "ok"),
    ]
    paths = (
        f"users/{cnpj}/campaigns/{campaign}/messages/m1" for cnpj, campaign in keys
    )
    shop.add(
        message_feed=[
            make_change_event(event_id, "create", None, document(), path=path)
            for event_id, path in enumerate(paths)
        ]
    )
    job(spark, shop, out_dir=out)
    history = Workspace.at(spark, shop, out).history
    assert rows(history.read(), "cnpj", "campaign_type") == sorted(keys)
    assert rows(
        jobs.compact_history_job(spark, shop, out_dir=out), "cnpj", "campaign_type"
    ) == sorted(keys)
    assert history.read().filter(f"cnpj = '{SHOP}'").count() == 3


def test_compaction_leaves_history_unchanged_on_crash_or_data_loss(spark, messy, out):
    history = Workspace.at(spark, messy, out).history
    original_rows = bag(history.open().read())
    with stop_at(Table, "append", afterwards=True), pytest.raises(SimulatedCrash):
        jobs.compact_history_job(spark, messy, out_dir=out)
    with pytest.raises(DataLossError):
        history.compact(lambda df: df.filter("status = 'sent'"))
    assert bag(history.read()) == original_rows


def test_rekeying_produces_feed_keyed_by_unprefixed_cnpj(spark, shop, out):
    segments = [SHOP, f"CNPJ_{SHOP}", "t1", f"cnpj_{SHOP}"]
    paths = [f"users/{segment}/campaigns/loyalty/messages/m1" for segment in segments]
    events = [
        make_change_event(event_id, "create", None, document(), path=path)
        for event_id, path in enumerate(paths)
    ]
    jobs.rekey_message_feed_job(
        spark, shop.add(tenants=[make_tenant()], message_feed=events * 2), out_dir=out
    )
    rekeyed_df = read_latest_output(spark, out, "rekeyed_feed")
    assert (
        values(
            to_history(recordable_events(rekeyed_df.filter("known = 'true'"))), "cnpj"
        )
        == [SHOP] * 3
    )
    assert values(rekeyed_df.filter("known = 'false'"), "path") == paths[3:]


def test_send_under_any_business_alias_applies_to_all_its_tenants(spark, shop, out):
    segments = [SHOP, f"CNPJ_{SHOP}", "t1", "t3", "nobody"]
    shop.add(
        tenants=[make_tenant("t1"), make_tenant("t2"), make_tenant("t3", OTHER_SHOP)],
        shop_customers=[customer(i, "1990-03-15") for i in range(5)],
        message_feed=[
            make_change_event(
                i,
                "create",
                None,
                document("sent", str(i), "2025-03-15 08:00"),
                path=path,
            )
            for i, path in enumerate(
                f"users/{segment}/campaigns/birthday/messages/m1"
                for segment in segments
            )
        ],
    )
    published = rows(
        rekey_then_publish_job(spark, shop, out_dir=out), "tenant_id", "customer_id"
    )
    assert published == [("t1", "3"), ("t1", "4"), ("t2", "3"), ("t2", "4")]
    rejected_df = spark.read.parquet(f"{out}/rejected_stream_rekeyed")
    assert rows(rejected_df, "segment", "reject_reason") == [
        ("nobody", "unknown_business")
    ]


def test_replay_repairs_rejected_events_only_when_related_events_agree(
    spark, shop, out
):
    shop.add(
        message_feed=[
            *[
                make_change_event(
                    1,
                    "create",
                    None,
                    document(customer_id="", when=None),
                    message="clear",
                )
            ]
            * 2,
            make_change_event(
                2, "delete", document(customer_id="7"), None, message="clear"
            ),
            make_change_event(
                3, "create", None, document(customer_id=None), message="disputed"
            ),
            make_change_event(
                4,
                "update",
                document(customer_id="8"),
                document(customer_id="8 "),
                message="disputed",
            ),
            make_change_event(5, "create", None, document(None, "7"), message="clear"),
        ]
    )
    with stop_at(HistoryTable, "append", afterwards=True), pytest.raises(
        SimulatedCrash
    ):
        jobs.replay_rejected_events_job(spark, shop, out_dir=out)
    result_df = jobs.replay_rejected_events_job(spark, shop, out_dir=out)
    assert rows(result_df, "event_id", "customer_id", "recovered") == [
        (1, "7", True),
        (3, None, False),
        (5, "7", False),
    ]
    history_df = Workspace.at(spark, shop, out).history.read()
    assert rows(history_df, "customer_id", "sent_at") == [("7", at("2025-03-14 12:00"))]
    quarantined = rows(
        read_latest_output(spark, out, "rejected_events"), "event_id", "reject_reason"
    )
    assert quarantined == [(3, "no_customer"), (5, "no_status")]
