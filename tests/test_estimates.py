"""Check that sketches and random samples stay within their error bounds, using exact results computed in Python."""

from collections import Counter, defaultdict
from datetime import UTC, timedelta
from decimal import Decimal
from math import sqrt
from random import Random

from tests.compare import rows
from tests.tables import (
    OTHER_SHOP,
    SHOP,
    at,
    customer,
    make_log_entry,
    make_sale,
    make_tenant,
)
from washline.clock import run_day
from washline.plans.send_lists import holdout_split_job
from washline.reports.compliance import approx_campaign_reach_job
from washline.reports.delivery import approx_delivery_latency_job
from washline.reports.rankings import approx_heavy_cpfs_job, approx_spend_quantiles_job

LARGE_SHOP = "00000000000009"


def get_valid_purchases(shop):
    return [
        row
        for row in shop.rows["shop_sales"]
        if row["status"] == "SUCESSO"
        and row["cpf"] is not None
        and row["sold_at"] is not None
    ]


def assert_quantiles(estimates, probabilities, population):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in population
        assert sum(value < estimate for value in population) <= (
            probability + 0.005
        ) * len(population)
        assert sum(value <= estimate for value in population) >= (
            probability - 0.005
        ) * len(population)


def test_campaign_reach_is_within_error_bounds(spark, messy, shop):
    synthetic_history = [
        make_log_entry(i % 25_000, "loyalty", f"2025-0{1 + i % 3}-10")
        for i in range(60_000)
    ]
    customers_by_group = defaultdict(set)
    for row in shop.add(
        message_history=messy.rows["message_history"] + synthetic_history
    ).rows["message_history"]:
        if row["customer_id"] is not None and row["sent_at"] is not None:
            month = run_day(row["sent_at"].replace(tzinfo=UTC)).replace(day=1)
            campaign = row["campaign_type"]
            for grain, *dimensions in (
                ("month", campaign, month),
                ("campaign", campaign, None),
                ("business", None, None),
            ):
                customers_by_group[grain, row["cnpj"], *dimensions].add(
                    row["customer_id"]
                )
    estimates = {
        tuple(group): reach
        for *group, reach in rows(approx_campaign_reach_job(spark, shop))
    }
    assert estimates.keys() == customers_by_group.keys()
    assert all(
        abs(estimates[group] - len(ids)) <= 0.03 * len(ids)
        for group, ids in customers_by_group.items()
    )


def test_spend_quantiles_are_within_error_bounds(spark, messy, shop):
    rng = Random(4)
    synthetic_sales = [
        make_sale(
            rng.randrange(9000),
            "2025-01-10",
            f"{rng.uniform(0, 90):.2f}",
            cnpj=LARGE_SHOP,
        )
        for _ in range(30_000)
    ]
    amounts = defaultdict(lambda: defaultdict(list))
    for row in get_valid_purchases(
        shop.add(shop_sales=messy.rows["shop_sales"]).add(shop_sales=synthetic_sales)
    ):
        if at("2024-12-01 03:00") <= row["sold_at"] < at("2025-03-16 03:00"):
            amounts[row["cnpj"]][row["cpf"]].append(row["amount"] or Decimal(0))
    result = rows(approx_spend_quantiles_job(spark, shop))
    assert [row[:2] for row in result] == sorted(
        (cnpj, len(buyers)) for cnpj, buyers in amounts.items()
    )
    for cnpj, _, *estimates in result:
        assert_quantiles(
            estimates[:2],
            (0.5, 0.9),
            [len(buyer_amounts) for buyer_amounts in amounts[cnpj].values()],
        )
        assert_quantiles(
            estimates[2:],
            (0.5, 0.9, 0.99),
            [sum(buyer_amounts) for buyer_amounts in amounts[cnpj].values()],
        )


def test_delivery_latency_is_within_error_bounds(spark, shop):
    rng, sent_at = Random(5), at("2025-03-01 12:00")
    latencies_us = [int(rng.lognormvariate(15, 2)) for _ in range(12_000)]

    def make_delivered_entry(index, latency_us):
        return make_log_entry(
            1,
            "loyalty",
            sent_at,
            "delivered",
            f"m{index}",
            updated_at=sent_at + timedelta(microseconds=latency_us),
        )

    history = [
        make_delivered_entry(i, latency_us + delay_us)
        for i, latency_us in enumerate(latencies_us)
        for delay_us in (0, 10**9)
    ]
    excluded_entries = [
        make_delivered_entry(-1, -1),
        make_log_entry(1, "loyalty", sent_at, "delivered", "untimed"),
        make_log_entry(1, "loyalty", sent_at),
    ]
    shop.add(message_history=history + excluded_entries)
    [(_, _, n_messages, *estimates)] = rows(approx_delivery_latency_job(spark, shop))
    assert n_messages == len(latencies_us)
    assert_quantiles(
        estimates, (0.5, 0.9, 0.99), [latency_us // 1000 for latency_us in latencies_us]
    )


def test_finds_heavy_hitter_cpfs_when_cardinality_exceeds_sketch_capacity(
    spark, messy, shop
):
    buyer_ids = [*range(10, 30_000), *[1] * 9000, *[2] * 402, *[3] * 195]
    Random(6).shuffle(buyer_ids)
    for batch in (buyer_ids[::2], buyer_ids[1::2]):
        shop.add(
            shop_sales=[
                make_sale(buyer_id, "2025-01-10", cnpj=LARGE_SHOP) for buyer_id in batch
            ]
        )
    purchases = get_valid_purchases(shop.add(shop_sales=messy.rows["shop_sales"]))
    shop_totals = Counter(row["cnpj"] for row in purchases)
    buyer_counts = Counter((row["cnpj"], row["cpf"]) for row in purchases)
    heavy_hitters = {
        (cnpj, cpf): metrics
        for cnpj, cpf, *metrics in rows(approx_heavy_cpfs_job(spark, shop))
    }
    assert {
        buyer
        for buyer, count in buyer_counts.items()
        if count >= 0.01 * shop_totals[buyer[0]]
    } <= heavy_hitters.keys()
    for buyer, (estimate, total) in heavy_hitters.items():
        assert total == shop_totals[buyer[0]]
        assert (
            buyer_counts[buyer] >= 0.005 * total >= abs(estimate - buyer_counts[buyer])
        )


def test_holdout_is_ten_percent_and_stable_as_audience_grows(spark, shop):
    def get_holdout_ids():
        ids_by_tenant = defaultdict(set)
        for tenant_id, customer_id in rows(
            holdout_split_job(spark, shop).filter("held_out"),
            "tenant_id",
            "customer_id",
        ):
            ids_by_tenant[tenant_id].add(int(customer_id))
        return ids_by_tenant

    shop.add(
        tenants=[make_tenant("t1"), make_tenant("t2"), make_tenant("t3", OTHER_SHOP)]
    )
    shop.add(
        shop_customers=[
            customer(i, "1990-03-15", cnpj=cnpj)
            for i in range(4000)
            for cnpj in (SHOP, OTHER_SHOP)
        ]
    )
    initial_holdout = get_holdout_ids()
    assert all(
        abs(len(initial_holdout[tenant_id]) - 400) <= sqrt(4000)
        for tenant_id in ("t1", "t3")
    )
    assert (
        initial_holdout["t1"] == initial_holdout["t2"]
        and len(initial_holdout["t1"] & initial_holdout["t3"]) < 80
    )
    shop.add(shop_customers=[customer(i, "1990-03-15") for i in range(4000, 5000)])
    assert {
        customer_id for customer_id in get_holdout_ids()["t1"] if customer_id < 4000
    } == initial_holdout["t1"]
