"""Tests for table read/write round trips, export ingestion and session-configured working directories."""

import json
from pathlib import Path

import pytest

from tests.compare import assert_tables_equal, bag, rows, read_latest_output, values
from tests.faults import SimulatedCrash, calls_of, stop_at
from tests.tables import (
    OTHER_SHOP,
    SHOP,
    customer,
    document,
    make_change_event,
    make_log_entry,
    make_sale,
    make_tenant,
)
from washline import session
from washline.plans.publishing import birthday_campaign_job
from washline.plans.storage import import_customer_exports_job
from washline.quality.customers import dedupe_customers_job, normalize_phones_job
from washline.quality.sales import validate_sales_job
from washline.schemas import BOOLEAN, LONG, SALES_SCHEMA, struct
from washline.sources.batches import BatchLog
from washline.sources.businesses import BUSINESS_TABLES, partition_by_business
from washline.sources.change_events import parse_change_events
from washline.sources.exports import with_business_exports
from washline.sources.folders import Folder, VersionedOutput
from washline.sources.inputs import Inputs
from washline.sources.tables import Table
from washline.sources.workspace import Workspace
from washline.streaming.buyers import stream_visits_job
from washline.streaming.history import record_history_job


def test_partition_by_business_preserves_rows_and_types(spark, messy, out):
    inputs = Inputs.of(spark, messy)
    partition_by_business(inputs, Folder(spark, out))
    for name in BUSINESS_TABLES:
        assert_tables_equal(
            Inputs(spark, out).business_table(name), inputs.business_table(name)
        )
    cnpjs = ["", OTHER_SHOP]
    assert_tables_equal(
        Inputs(spark, out).of_businesses(cnpjs).sales(),
        inputs.sales().filter(f"cnpj IN {tuple(cnpjs)}"),
    )


def test_validate_sales_splits_all_rows_into_clean_or_quarantined(spark, messy, out):
    validate_sales_job(spark, messy, out_dir=out)
    version = VersionedOutput(Folder(spark, out) / "screened_sales").latest()
    written = Table(
        version, struct(SALES_SCHEMA, quarantined=BOOLEAN), ["quarantined", "cnpj"]
    ).read()
    clean, quarantined = (
        written.filter(f"quarantined = {flag}").drop("quarantined")
        for flag in (False, True)
    )
    assert bag(clean) + bag(quarantined) == bag(Inputs.of(spark, messy).sales())
    assert set(bag(clean).values()) == {1}


def test_invalid_customers_are_quarantined(spark, shop, out):
    shop.add(shop_customers=[customer(1), customer(None, phone="123")])
    dedupe_customers_job(spark, shop, out_dir=out)
    normalize_phones_job(spark, shop, out_dir=out)
    assert rows(read_latest_output(spark, out, "customers_without_id"), "phone") == [
        ("123",)
    ]
    assert rows(read_latest_output(spark, out, "rejected_contacts"), "raw_phone") == [
        ("123",)
    ]
    assert rows(read_latest_output(spark, out, "clean_contacts"), "phone") == [
        ("5511900000001",)
    ]


def test_business_exports_match_input_tables(spark, shop, tmp_path):
    export_rows = {
        "RAW/clientes": {
            "id": 1,
            "nome": "Cliente 1",
            "cpf": "00000000001",
            "telefone": "(11) 90000-0001",
            "dataNascimento": "1990-06-01T00:00:00Z",
            "dataCadastro": "2024-01-10 12:00:00 UTC",
        },
        "RAW/vendas": {
            "cpfCliente": "00000000001",
            "data": "2025-01-10T09:00:00-03:00",
            "valor": 17.9,
            "status": "SUCESSO",
            "tipoPagamento": "CARTAO",
        },
        "CAMPAIGN/message_history": {
            "user_id": "1",
            "campaign_type": "loyalty",
            "sent_at": "2025-02-01T00:00:00Z",
            "status": "sent",
            "created_at": "2025-02-01T00:00:00Z",
            "metadata": {"messageId": "m1", "source": "cloud-function"},
        },
    }
    for cnpj in (SHOP, OTHER_SHOP):
        for table, row in export_rows.items():
            folder = tmp_path / f"exports/CNPJ_{cnpj}_{table}"
            folder.mkdir(parents=True)
            (folder / "part-0.json").write_text(json.dumps(row))
        shop.add(
            shop_customers=[customer(1, cnpj=cnpj)],
            shop_sales=[make_sale(1, "2025-01-10 12:00", "17.90", cnpj=cnpj)],
            message_history=[
                make_log_entry(1, "loyalty", "2025-02-01", "sent", "m1", cnpj=cnpj)
            ],
        )
    inputs = Inputs.of(spark, shop)
    imported = with_business_exports(inputs, str(tmp_path / "exports"), "json")
    for name in BUSINESS_TABLES:
        expected = inputs.business_table(name)
        if "id" in expected.columns:
            expected = expected.withColumn("id", expected.id.cast("string"))
        assert_tables_equal(imported.business_table(name), expected)
    assert_tables_equal(
        stream_visits_job(spark, imported), stream_visits_job(spark, inputs)
    )


@pytest.fixture
def exports(tmp_path):
    """Write a customer export for one business, ending with six deliberately invalid lines."""
    ids = ["c-7", "007", 2**63 + 1]
    valid_lines = [
        json.dumps(
            {"id": id_, "telefone": "11900000001", "dataNascimento": "1990-03-15"}
        )
        for id_ in ids
    ]
    invalid_lines = [
        '{"id": 1',
        '{"id": 1} {"id": 2}',
        '[{"id": 1}]',
        "",
        '{"nome": "Ana"}',
        '{"id": 4, "dataCadastro": "ontem"}',
    ]
    folder = tmp_path / f"exports/CNPJ_{SHOP}_RAW/clientes"
    folder.mkdir(parents=True)
    (folder / "part-0.json").write_text("\n".join([*valid_lines, *invalid_lines]))
    return str(tmp_path / "exports"), invalid_lines


def test_import_matches_string_ids_to_history_and_quarantines_invalid_lines(
    spark, shop, exports, out
):
    source, invalid_lines = exports
    shop.add(
        tenants=[make_tenant("t1"), make_tenant("t2", OTHER_SHOP)],
        shop_customers=[
            customer(5, "1990-03-15"),
            customer(6, "1990-03-15", cnpj=OTHER_SHOP),
        ],
        message_history=[
            make_log_entry(0, "birthday", "2025-03-15 08:00", customer_id="007")
        ],
    )
    for _ in range(2):
        outcomes = values(
            import_customer_exports_job(spark, shop, out_dir=out, source=source),
            "outcome",
        )
        assert outcomes == [*["bad_json"] * 4, "bad_time", "no_id", *["ok"] * 3]
    assert values(spark.read.parquet(f"{out}/quarantined_customers"), "line") == sorted(
        invalid_lines
    )
    assert values(birthday_campaign_job(spark, shop, out_dir=out), "customer_id") == [
        "6",
        str(2**63 + 1),
        "c-7",
    ]


def test_direct_export_read_raises_on_or_quarantines_invalid_lines(
    spark, shop, exports, out
):
    source, _ = exports
    with pytest.raises(Exception, match="bad_json"):
        with_business_exports(
            Inputs.of(spark, shop), source, "json"
        ).customers().collect()
    customers = with_business_exports(
        Inputs.of(spark, shop), source, "json", out
    ).customers()
    assert values(customers, "id") == [None, "007", str(2**63 + 1), "c-7"]
    assert values(read_latest_output(spark, out, "shop_customers"), "outcome") == [
        *["bad_json"] * 4,
        "bad_time",
    ]


@pytest.mark.parametrize("given, read", [("7L", "7"), ("'c-7'", "c-7")])
def test_parquet_exports_accept_long_or_string_ids(spark, shop, out, given, read):
    spark.sql(f"SELECT {given} AS id, 'Ana' AS nome").write.parquet(
        f"{out}/CNPJ_1 2%2F3_RAW/clientes"
    )
    customers = with_business_exports(Inputs.of(spark, shop), out).customers()
    assert rows(customers, "cnpj", "id", "name", "phone") == [
        ("1 2/3", read, "Ana", None)
    ]


def test_records_history_from_json_lines_feed(spark, shop, tmp_path):
    event = {
        "event_id": 1,
        "op": "create",
        "path": f"users/{SHOP}/campaigns/loyalty/messages/m1",
        "after": {
            "userId": "1",
            "sentAt": "2025-03-14T09:00:00-03:00",
            "status": "sent",
            "unknown": 1,
        },
        "changed_at": "2025-03-14T12:00:00Z",
        "received_at": "2025-03-14T12:00:00",
    }
    # Deliberately malformed records.
    invalid = [
        "",
        '{"event_id": 2',
        json.dumps(event | {"op": None}),
        json.dumps(event | {"after": {"sentAt": "?"}}),
    ]
    (tmp_path / "events").mkdir()
    (tmp_path / "events/part-0.json").write_text(
        "\n".join([*invalid, json.dumps(event)])
    )
    assert values(
        parse_change_events(spark.read.text(f"{tmp_path}/events"))[1], "value"
    ) == sorted(invalid)

    inputs = Inputs.of(
        spark, shop.add(message_feed=[make_change_event(1, "create", None, document())])
    )
    json_inputs = inputs.streaming(
        message_feed=lambda reader: parse_change_events(
            reader.text(f"{tmp_path}/events")
        )[0]
    )
    assert (
        bag(record_history_job(spark, json_inputs))
        == bag(record_history_job(spark, inputs))
        != {}
    )


def test_workspace_rejects_inputs_filtered_by_business(spark, shop, out):
    with pytest.raises(ValueError, match="all businesses"):
        Workspace(Inputs.of(spark, shop).of_businesses([SHOP]), out)


def test_streaming_a_table_with_an_overridden_source_raises(spark, shop):
    inputs = Inputs.of(spark, shop)
    with pytest.raises(ValueError, match="another source"):
        inputs.reading(shop_sales=inputs.sales).sales_stream()


def test_append_ignores_uncommitted_files_from_a_crashed_write(spark, out):
    table = Table(Folder(spark, out), struct(id=LONG))
    # Output from completed tasks is staged here until the job commits.
    spark.range(5).write.parquet(f"{out}/_temporary/0/task_202503150930_0001_m_000000")
    table.append(spark.range(2))
    assert rows(table.read()) == [(0,), (1,)]


def test_batch_log_overwrites_only_uncommitted_batches(spark, out):
    df = spark.range(4).selectExpr("id", "id % 2 AS part")
    log = BatchLog(Table(Folder(spark, out), df.schema, ["part"]))
    with calls_of(Table, "replace_partitions") as replace_calls:
        log.write(df, 0)
        with stop_at(Table, "append", afterwards=True), pytest.raises(SimulatedCrash):
            log.write(df, 1)
        assert log.read().count() == 4 and not replace_calls
        log.write(df, 1)
    assert log.read().count() == 8 and len(replace_calls) == 1


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    folder = tmp_path / "a, b"
    names = [",", "k=%2F {x}", "v1"]
    assert Folder(spark, str(folder)).names() == []
    for name in names:
        (folder / name).mkdir(parents=True)
    assert (
        sorted(Folder(spark, str(folder)).names()) == names
        and Folder(spark, f"{folder}/v1").names() == []
    )


def test_latest_ignores_uncommitted_versions(spark, out):
    versions = VersionedOutput(Folder(spark, out))
    assert versions.latest() is None
    with versions.publishing() as first:
        pass
    with pytest.raises(ZeroDivisionError), versions.publishing() as second:
        second.mark("part-0")
        raise ZeroDivisionError
    assert versions.latest() == first
    with versions.publishing() as third:
        assert not third.exists()
    assert versions.latest() == third


def test_workspace_defaults_to_a_unique_folder_in_the_shared_checkpoint_dir(
    spark, shop
):
    first, second = (Path(Workspace.at(spark, shop).folder.path) for _ in range(2))
    assert first != second and first.parent == second.parent == Path(
        session.shared_checkpoint_dir(spark)
    )


def test_checkpoints_use_the_configured_directory(
    spark, settings, monkeypatch, tmp_path, out
):
    # The real config cannot be changed after the session starts, so patch in a substitute key.
    monkeypatch.setattr(session, "CHECKPOINT_DIR", "spark.washline.standIn")
    spark.sparkContext.setCheckpointDir(str(tmp_path / "elsewhere"))
    with settings({session.CHECKPOINT_DIR: f"file://{out}/"}):
        checkpointed = session.checkpoint_to_storage(spark.range(3))
    assert list(Path(out).glob("*/rdd-*/part-*")) and checkpointed.count() == 3


def test_cluster_requires_a_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_DIR", "spark.washline.neverSet")
    session.shared_checkpoint_dir(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.shared_checkpoint_dir(spark)


def test_defaults_do_not_override_explicit_session_config(spark, settings):
    key = "spark.sql.parquet.outputTimestampType"
    with settings({key: "INT96"}):
        assert session.configure(spark).conf.get(key) == "INT96"
