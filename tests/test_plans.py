"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import values
from tests.faults import calls_of
from tests.tables import SHOP, customer
from washline.catalog import jobs
from washline.clock import DEFAULT_AS_OF
from washline.operators.skew import lookup
from washline.plans.audiences import run_all_campaigns
from washline.quality.identities import matching_id_pairs
from washline.quality.sales import classify_sales
from washline.sources.businesses import partition_by_business
from washline.sources.folders import Folder
from washline.sources.inputs import Inputs
from washline.sources.tables import Table
from washline.sources.targets import scan_targets
from washline.sources.workspace import Workspace
from washline.streaming.buyers import get_earliest_purchases

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


def find_scan_nodes(plan, table):
    return [
        node for node in plan.split("\n\n") if re.search(rf"Location: .*/{table}", node)
    ]


def line(node, prefix):
    return next((text for text in node.splitlines() if text.startswith(prefix)), "")


def test_all_campaigns_scan_each_table_once_without_python_udfs(spark, messy, explain):
    plan = explain(jobs()["run_all_campaigns"](spark, messy))
    assert [
        len(find_scan_nodes(plan, table))
        for table in ("shop_sales", "shop_customers", "message_history")
    ] == [1, 1, 1]
    assert "message_content" not in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Window", plan)


def test_no_broadcast_when_auto_broadcast_is_disabled(spark, messy, explain, settings):
    with settings(NO_BROADCAST):
        assert "Broadcast" not in explain(jobs()["holdout_split"](spark, messy))


@pytest.mark.parametrize(
    "job, table, pushed",
    [
        (
            "loyalty_audience",
            "shop_sales",
            ["EqualTo(status,SUCESSO)", "GreaterThanOrEqual(sold_at"],
        ),
        (
            "loyalty_audience",
            "message_history",
            ["EqualTo(campaign_type,loyalty)", "GreaterThanOrEqual(sent_at"],
        ),
        (
            "welcome_audience",
            "shop_customers",
            ["GreaterThanOrEqual(registered_ts", "LessThan(registered_ts"],
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, messy, explain, job, table, pushed):
    [scan] = find_scan_nodes(explain(jobs()[job](spark, messy)), table)
    assert all(predicate in line(scan, "PushedFilters") for predicate in pushed)


def test_birthday_audience_does_not_scan_sales(spark, messy, explain):
    assert not find_scan_nodes(
        explain(jobs()["birthday_audience"](spark, messy)), "shop_sales"
    )


def test_single_tenant_run_prunes_partitions(spark, messy, out, explain):
    partitioned_inputs = partition_by_business(
        Inputs.of(spark, messy), Folder(spark, out)
    )
    plan = explain(run_all_campaigns(partitioned_inputs, DEFAULT_AS_OF, "t1"))
    for table in ("shop_sales", "shop_customers", "message_history"):
        assert SHOP in line(find_scan_nodes(plan, table)[0], "PartitionFilters")


def test_single_snapshot_scan_prunes_partitions(spark, messy, out, explain):
    targets_df = Workspace.at(spark, messy, out).open_targets().read()
    filters = line(
        find_scan_nodes(explain(scan_targets(targets_df, "007", "loyalty")), "targets")[
            0
        ],
        "PartitionFilters",
    )
    assert "007" in filters and "loyalty" in filters


def test_lookup_uses_skew_join_against_aggregate(spark, explain, settings):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, -1) AS key", "uuid() AS payload"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(NO_BROADCAST | low_skew_thresholds):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left")
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in explain(joined_df, "simple")


def test_earliest_purchases_apply_group_limit_before_shuffle(spark, messy, explain):
    plan = explain(get_earliest_purchases(Inputs.of(spark, messy).sales(), 5), "simple")
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_pairs_for_skewed_name_are_unique_and_evenly_partitioned(spark, shop, settings):
    shop.add(
        shop_customers=[
            customer(customer_id, name="Maria") for customer_id in range(3000)
        ]
    )
    with settings(NO_BROADCAST):
        pairs_df = matching_id_pairs(Inputs.of(spark, shop).customers())
        partition_sizes = values(
            pairs_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert (
            sum(partition_sizes)
            == pairs_df.filter("id_a < id_b").distinct().count()
            == 4_498_500
        )
    assert len(partition_sizes) == 8 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_screening_scans_history_once_apart_from_dead_phone_detection(
    spark, messy, explain, settings
):
    with settings(NO_BROADCAST):
        plan = explain(jobs()["screen_targets"](spark, messy))
    [scan] = find_scan_nodes(plan, "message_history")
    assert "In(cnpj" in line(scan, "PushedFilters") and "message_content" not in plan


def test_classify_sales_uses_single_scan(spark, messy, explain):
    classified_df = classify_sales(Inputs.of(spark, messy).sales(), DEFAULT_AS_OF)
    classified_df.toArrow()
    final_plan = explain(classified_df, "simple").partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


@pytest.mark.parametrize("job", ["validate_sales", "rekey_message_feed"])
def test_full_table_is_written_once_and_read_back_for_result(
    spark, messy, explain, job
):
    with calls_of(Table, "append") as writes:
        plan = explain(jobs()[job](spark, messy))
    assert (
        len(writes) == 1 and plan.count("Location:") == 1 and "ExistingRDD" not in plan
    )


@pytest.mark.parametrize("job", ["ingest_then_publish", "rekey_then_publish"])
def test_targets_are_materialized_once_for_write_and_result(spark, messy, explain, job):
    with calls_of(Table, "replace_partitions") as writes:
        result_df = jobs()[job](spark, messy)
    [(_, written_df)] = writes
    assert not re.search(
        "Aggregate|Exchange|Join|Location:", explain(written_df) + explain(result_df)
    )
