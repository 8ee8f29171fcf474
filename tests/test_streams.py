"""Check that streaming results depend only on the input data, not on arrival order, batching, crashes or restarts."""

import threading
import time
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_tables_equal, rows, values
from tests.faults import calls_of, stop_at
from tests.tables import (
    OTHER_SHOP,
    at,
    customer,
    document,
    make_change_event,
    make_request,
    make_sale,
    target,
    make_tenant,
)
from washline.catalog import jobs
from washline.clock import DEFAULT_AS_OF
from washline.operators import skew
from washline.operators.purchases import purchase_profile
from washline.operators.running import HOT_KEY_ROWS
from washline.plans.publishing import birthday_campaign_job
from washline.schemas import LONG, struct
from washline.session import SHUFFLE_PARTITIONS
from washline.sources.batches import BatchLog
from washline.sources.folders import Folder
from washline.sources.inputs import Inputs
from washline.sources.tables import Table
from washline.sources.targets import TargetTable
from washline.sources.workspace import Workspace
from washline.streaming import conversions
from washline.streaming.buyers import (
    get_profiles_as_of,
    stream_visits_job,
    track_purchase_totals,
)
from washline.streaming.conversions import stream_conversions_job
from washline.streaming.history import record_history_job
from washline.streaming.monitoring import stream_overdue_messages_job
from washline.streaming.progress import (
    stream_target_progress_job,
    track_target_progress,
)
from washline.streaming.requests import request_outcomes, stream_run_requests_job
from washline.streaming.runner import TriggerConfig
from washline.streaming.sinks import UpsertTable

STREAMING_JOBS = [
    name
    for name, job in jobs().items()
    if job.__module__.startswith("washline.streaming.")
]
STREAMING_TABLES = ("message_feed", "shop_sales", "sales_feed", "run_requests")


def delete_last_commits(out):
    """Delete each checkpoint's last commit to simulate a crash between write and commit, forcing a batch replay."""
    for commits_dir in Path(out).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink()


def test_rejected_events_are_written_once_and_restart_is_idempotent(spark, shop, out):
    shop.add(message_feed=[make_change_event(1, "create", None, document())] * 2)
    shop.add(message_feed=[make_change_event(2, "create", None, document(when=None))])
    for _ in range(2):
        assert (
            record_history_job(
                spark, shop, out_dir=out, pace=TriggerConfig(files_per_batch=1)
            ).count()
            == 2
        )
    assert rows(
        spark.read.parquet(f"{out}/rejected_stream"), "event_id", "reject_reason"
    ) == [(2, "no_sent_at")]


def test_stream_recovers_from_a_crash_during_the_first_offset_write(spark, shop, out):
    offsets_dir = Path(out, "checkpoints/history/offsets")
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.unfinished.tmp").touch()
    shop.add(message_feed=[make_change_event(1, "create", None, document())])
    assert record_history_job(spark, shop, out_dir=out).count() == 1


def test_running_stream_picks_up_new_files(spark, shop, out):
    options = {"out_dir": out, "pace": TriggerConfig(every="200 milliseconds")}
    stream_thread = threading.Thread(
        target=record_history_job, args=(spark, shop), kwargs=options
    )
    stream_thread.start()
    try:
        history = Workspace.at(spark, shop, out).history
        deadline = time.monotonic() + 60
        for event_number in (1, 2):
            shop.add(
                message_feed=[
                    make_change_event(event_number, "create", None, document())
                ]
            )
            while history.read().count() < event_number:
                assert time.monotonic() < deadline
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()


def test_each_request_has_one_persisted_outcome_across_midnight_and_failures(
    spark, shop, out
):
    def process_requests(data, as_of):
        return rows(
            stream_run_requests_job(spark, data, out_dir=out, as_of=as_of),
            "tenant_id",
            "created_at",
        )

    past_midnight = DEFAULT_AS_OF.replace(hour=3, minute=0, second=10)
    shop.add(
        tenants=[make_tenant("t1"), make_tenant("t2")],
        shop_customers=[customer(1, "1990-03-15")],
    )
    shop.add(
        run_requests=[
            make_request(1, "t1", "all", "2025-03-15 02:59:50"),
            make_request(2, "nobody", "all"),
        ]
    )
    assert process_requests(shop, past_midnight) == [("t1", at("2025-03-15 03:00:10"))]

    shop.add(
        run_requests=[
            make_request(3, "t2", "birthday"),
            make_request(4, "t2", "loyalty"),
            make_request(5, "t2", "promo"),
        ]
    )
    failing_inputs = Inputs.of(spark, shop).reading(shop_sales=lambda: 1 / 0)
    assert process_requests(failing_inputs, DEFAULT_AS_OF) == [
        ("t1", at("2025-03-15 03:00:10")),
        ("t2", at("2025-03-15 09:30")),
    ]
    outcomes = rows(
        request_outcomes(Workspace.at(spark, shop, out)).read(),
        "request_id",
        "outcome",
        "error",
    )
    assert [outcome for _, outcome, _ in outcomes] == [
        "served",
        "no_config",
        "served",
        "failed",
        "unknown_campaign",
    ]
    assert "ZeroDivisionError" in outcomes[3][2]


def test_clock_advances_only_with_a_processing_time_trigger():
    fixed_clock = TriggerConfig().clock(DEFAULT_AS_OF)
    live_clock = TriggerConfig(every="1 minute").clock(DEFAULT_AS_OF)
    time.sleep(0.01)
    assert fixed_clock() == DEFAULT_AS_OF < live_clock()


def test_late_arriving_sale_merges_two_visits(spark, shop, out):
    timestamps = ["2025-03-01 23:00", "2025-03-02 03:00", "2025-03-02 05:00:00.000001"]
    shop.add(shop_sales=[make_sale(1, ts) for ts in timestamps])
    assert stream_visits_job(spark, shop, out_dir=out).count() == 3
    shop.add(shop_sales=[make_sale(1, "2025-03-02 01:00", None)])
    assert rows(
        stream_visits_job(spark, shop, out_dir=out),
        "visit_end",
        "n_purchases",
        "total_spent",
    ) == [
        (at("2025-03-02 03:00"), 3, Decimal("20.00")),
        (at("2025-03-02 05:00:00.000001"), 1, Decimal("10.00")),
    ]


def test_overdue_alert_fires_after_deadline_and_clears_if_resolved_on_time(
    spark, shop, out
):
    tomorrow = DEFAULT_AS_OF + timedelta(days=1)
    shop.add(
        message_feed=[
            make_change_event(1, "create", None, document(), "2025-03-14 12:00")
        ]
    )
    assert stream_overdue_messages_job(spark, shop, out_dir=out).isEmpty()
    assert (
        stream_overdue_messages_job(spark, shop, out_dir=out, as_of=tomorrow).count()
        == 1
    )
    shop.add(
        message_feed=[
            make_change_event(
                2, "update", document(), document("delivered"), "2025-03-15 12:00"
            )
        ]
    )
    assert stream_overdue_messages_job(
        spark, shop, out_dir=out, as_of=tomorrow
    ).isEmpty()


def test_purchase_is_attributed_to_send_regardless_of_arrival_order(spark, shop, out):
    shop.add(
        shop_customers=[customer(1)],
        shop_sales=[make_sale(1, "2025-03-21 12:00"), make_sale(1, "2025-03-14 12:00")],
    )
    assert stream_conversions_job(spark, shop, out_dir=out).isEmpty()
    shop.add(
        message_feed=[
            make_change_event(1, "create", None, document(when="2025-03-14 12:00"))
        ]
    )
    assert values(stream_conversions_job(spark, shop, out_dir=out), "n_purchases") == [
        1
    ]
    shop.add(
        shop_sales=[
            make_sale(1, "2025-03-20 12:00"),
            make_sale(1, "2025-03-21 12:00:01"),
        ]
    )
    result = stream_conversions_job(spark, shop, out_dir=out)
    assert rows(result, "first_purchase_at", "n_purchases") == [
        (at("2025-03-20 12:00"), 2)
    ]


def test_purchase_totals_match_batch_profiles_at_a_later_run_time(spark, messy):
    workspace = Workspace.at(spark, messy)
    later = DEFAULT_AS_OF + timedelta(days=9)
    totals = track_purchase_totals(
        workspace, workspace.inputs.sales_stream(), DEFAULT_AS_OF
    ).read()
    assert_tables_equal(
        get_profiles_as_of(totals, later),
        purchase_profile(workspace.inputs.sales(), later),
    )


def test_attempts_are_counted_once_and_reset_on_republish(spark, shop, out):
    def run_progress_job():
        return rows(
            stream_target_progress_job(spark, shop, out_dir=out), "status", "attempts"
        )

    shop.add(
        tenants=[make_tenant()],
        shop_customers=[customer(1, "1990-03-15")],
        stored_targets=[target("t1", "birthday", 1, attempts=2)],
        message_feed=[
            make_change_event(
                1, "create", None, document("failed"), campaign="birthday"
            )
        ],
    )
    with stop_at(TargetTable, "rewrite", afterwards=True), pytest.raises(
        StreamingQueryException
    ):
        run_progress_job()
    assert run_progress_job() == [("failed", 3)]
    birthday_campaign_job(spark, shop, out_dir=out)
    shop.add(
        message_feed=[
            make_change_event(
                2,
                "create",
                None,
                document("sent"),
                "2025-03-15 10:00",
                "m2",
                "birthday",
            )
        ]
    )
    assert run_progress_job() == [("sent", 1)]


@pytest.mark.parametrize(
    "newest_by, expected",
    [((), [(1, 1), (2, 2), (3, 1)]), (("version",), [(1, 5), (3, 1)])],
)
def test_upsert_table_compaction_preserves_rows(
    spark, settings, out, newest_by, expected
):
    with settings({SHUFFLE_PARTITIONS: "1"}):
        table = UpsertTable(
            Folder(spark, out),
            struct(key=LONG, version=LONG),
            ["key"],
            newest_by,
            fold_every=2,
        )
    batches = [
        "(1L, 5L, false), (2L, 1L, false)",
        "(2L, 3L, true)",
        "(3L, 1L, false)",
        "(1L, 1L, false), (2L, 2L, false)",
    ]
    for batch_id, changes in enumerate(batches):
        table.write(
            spark.sql(f"VALUES {changes} AS changes(key, version, deleted)"), batch_id
        )
    assert rows(table.read()) == expected
    assert rows(table.read(before=2)) == [(1, 5)]
    assert rows(
        table.log.batches.read_batches(2, 2).filter("NOT deleted"), "key", "version"
    ) == [(1, 5), (3, 1)]


def test_finding_the_last_batch_takes_few_filesystem_lookups(spark, out):
    log = BatchLog(Table(Folder(spark, out), struct(key=LONG)))
    Path(out, "_commits").mkdir(parents=True)
    for batch_id in range(1440):
        if batch_id < 10:
            assert log.last() == batch_id - 1
        Path(out, f"_commits/{batch_id}").touch()
    with calls_of(Folder, "_resolve") as lookups:
        assert log.last() == 1439
    assert len(lookups) < 25


def test_small_batch_io_does_not_grow_with_batch_count(spark, out):
    table = UpsertTable(
        Folder(spark, out), struct(key=LONG, version=LONG), ["key"], fold_every=3
    )
    table.write(spark.range(100).selectExpr("id AS key", "0L AS version"), 0)
    lookup_key = spark.sql("SELECT 7L AS key")
    io_counts = []
    for batch_id in range(1, 10):
        with calls_of(Folder, "_resolve") as lookups, calls_of(
            Table, "read_folders"
        ) as reads:
            table.write(
                table.read(batch_id, lookup_key).selectExpr(
                    "key", "version + 1 AS version"
                ),
                batch_id,
            )
        assert not {out, f"{out}/_commits"} & {folder.path for (folder,) in lookups}
        output_files = list(Path(out, f"batch={batch_id}").glob("*/part-*"))
        io_counts.append(
            (len(lookups), sum(len(folders) for _, folders in reads), len(output_files))
        )
    assert max(io_counts[5:]) == max(io_counts[:4]) and {
        n_files for _, _, n_files in io_counts
    } == {1}
    assert rows(table.read()) == [(key, 9 if key == 7 else 0) for key in range(100)]


def test_progress_reads_and_rewrites_only_affected_snapshots(spark, shop, out):
    snapshots = [("t1", "loyalty"), ("t1", "welcome"), ("t2", "loyalty")]
    shop.add(
        tenants=[make_tenant("t1"), make_tenant("t2", OTHER_SHOP)],
        stored_targets=[target(*key, 1) for key in snapshots],
    )
    workspace = Workspace.at(
        spark,
        shop.add(message_feed=[make_change_event(1, "create", None, document())]),
        out,
    )
    files_before = set(workspace.open_targets().read().inputFiles())
    with calls_of(TargetTable, "read") as full_scans, calls_of(
        Table, "read_partitions"
    ) as partition_reads:
        track_target_progress(workspace, workspace.inputs.feed_stream())
    assert not full_scans and [keys for _, keys in partition_reads] == [
        [("t1", "loyalty")]
    ]
    assert len(files_before & set(workspace.inputs.stored_targets().inputFiles())) == 2
    assert not list(Path(out, "targets/_rewrites").iterdir())


def test_conversions_prune_by_week_and_handle_late_arriving_customers(spark, shop, out):
    shop.add(
        message_feed=[make_change_event(1, "create", None, document())],
        shop_sales=[make_sale(1, f"{year}-03-15") for year in (2020, 2022)],
    )
    assert stream_conversions_job(spark, shop, out_dir=out).isEmpty()
    shop.add(shop_customers=[customer(1)], shop_sales=[make_sale(1, "2025-03-15")])
    with calls_of(Table, "read_folders") as reads:
        assert values(
            stream_conversions_job(spark, shop, out_dir=out), "n_purchases"
        ) == [1]
    assert not [
        folder
        for _, folders in reads
        for folder in folders
        if "conversion_purchases/batch=0" in folder.path
    ]


def test_conversions_materialize_candidate_purchases_without_rereading_current_batch(
    spark, shop, out
):
    shop.add(shop_customers=[customer(1)], shop_sales=[make_sale(1, "2025-03-15")])
    stream_conversions_job(spark, shop, out_dir=out)
    shop.add(
        message_feed=[make_change_event(1, "create", None, document())],
        shop_sales=[make_sale(i, "2025-03-16") for i in (1, 2)],
    )
    with calls_of(Table, "read_folders") as reads, calls_of(
        conversions, "purchases_after"
    ) as match_calls:
        assert values(
            stream_conversions_job(spark, shop, out_dir=out), "n_purchases"
        ) == [2]
    assert not [
        folder
        for _, folders in reads
        for folder in folders
        if "conversion_purchases/batch=1" in folder.path
    ]
    [(_, candidate_purchases)] = match_calls
    assert not candidate_purchases.inputFiles() and candidate_purchases.count() == 2


def test_conversions_join_only_purchases_in_the_weeks_of_earlier_sends(
    spark, shop, out
):
    shop.add(
        shop_customers=[customer(1)],
        message_feed=[make_change_event(1, "create", None, document())],
    )
    with calls_of(conversions, "lookup") as joins:
        for n_purchases in (1, 2):
            shop.add(
                shop_sales=[make_sale(1, f"{year}-03-15") for year in range(2020, 2026)]
            )
            assert values(
                stream_conversions_job(spark, shop, out_dir=out), "n_purchases"
            ) == [n_purchases]
    assert [candidates.count() for _, candidates, *_ in joins] == [0, 1]


@pytest.mark.parametrize("limit", [1000, 0], ids=["few keys", "many and hot keys"])
def test_conversions_handle_nulls_and_duplicates_across_a_crash(
    spark, shop, out, monkeypatch, settings, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    assert stream_conversions_job(spark, shop, out_dir=out).isEmpty()
    sends = [
        make_change_event(i, "create", None, document(customer_id=id_))
        for i, id_ in enumerate(["1", "2", "3", "", None])
    ]
    incomplete = [
        make_sale(1, None),
        *(
            make_sale(1, "2025-03-15", **{column: None})
            for column in ("cnpj", "cpf", "status")
        ),
    ]
    shop.add(
        shop_customers=[
            customer(1),
            customer(1, cpf="9"),
            customer(2, cpf=None),
            customer(3, cpf=""),
            customer(None),
        ],
        message_feed=sends * 2,
        shop_sales=[
            *incomplete,
            make_sale(1, "2025-03-16"),
            make_sale(1, "2025-03-16"),
            make_sale(1, "2025-03-15", cpf="9"),
        ],
    )
    with settings({HOT_KEY_ROWS: str(limit)}):
        assert rows(
            stream_conversions_job(spark, shop, out_dir=out), "event_id", "n_purchases"
        ) == [(0, 2)]
        shop.add(
            message_feed=sends[:1],
            shop_sales=[
                make_sale(1, "2025-03-16"),
                make_sale(3, "2025-03-21 12:00", None, cpf=""),
            ],
        )
        with stop_at(UpsertTable, "write"), pytest.raises(StreamingQueryException):
            stream_conversions_job(spark, shop, out_dir=out)
        result = stream_conversions_job(spark, shop, out_dir=out)
    assert rows(result, "event_id", "first_purchase_at", "n_purchases", "revenue") == [
        (0, at("2025-03-16"), 3, Decimal("30.00")),
        (2, at("2025-03-21 12:00"), 1, Decimal("0.00")),
    ]
