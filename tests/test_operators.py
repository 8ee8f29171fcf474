"""Tests for the skew-handling operators, checked against brute-force Python implementations."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tests.compare import bag, rows, values
from tests.tables import customer
from washline.operators import skew
from washline.operators.components import connected_components
from washline.operators.edit_distance import find_similar_pairs
from washline.operators.running import (
    HOT_KEY_ROWS,
    KeyGrouping,
    as_of_join,
    earlier,
    later,
    next_value,
)
from washline.operators.skew import prefilter_by_keys, repeat_rows
from washline.quality.identities import near_duplicate_customers_job


def make_df(spark, column_names, records):
    return spark.createDataFrame(pa.table(list(zip(*records)), column_names.split()))


def edit_distance(left, right):
    previous = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        current = [i]
        for j, right_char in enumerate(right, 1):
            current.append(
                min(
                    previous[j] + 1,
                    current[-1] + 1,
                    previous[j - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize(
    "hot_rows", [10**6, 100, 1], ids=["plain", "one hot", "all sliced"]
)
@pytest.mark.parametrize("ties", ["earlier", "later"])
def test_as_of_join_matches_brute_force(spark, settings, hot_rows, ties):
    rng = Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    probes = [
        (probe_id, rng.choice([*keys, "alone"]), rng.randrange(40))
        for probe_id in range(120)
    ]
    facts = [
        (rng.choice(keys), rng.randrange(40), rng.choice([None, 1, 5, -2]))
        for _ in range(200)
    ]
    expected = []
    for probe_id, key, time in probes:
        matches = [
            (ts, value)
            for fact_key, ts, value in facts
            if fact_key == key and value is not None
        ]
        cutoff = time + (ties == "earlier")
        before = [v for ts, v in matches if ts < cutoff]
        after = [v for ts, v in matches if ts >= cutoff]
        next_five = min(
            (ts for ts, value in matches if ts >= cutoff and value == 5), default=None
        )
        expected.append(
            (
                probe_id,
                key,
                time,
                sum(before) if before else None,
                min(after, default=None),
                next_five,
            )
        )

    with settings(
        {
            HOT_KEY_ROWS: str(hot_rows),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        input_dfs = make_df(spark, "number key time", probes), make_df(
            spark, "key at value", facts
        )
        measures = {
            "total": earlier("sum", "value"),
            "least": later("min", "value"),
            "next_five": next_value("IF(value = 5, at, NULL)"),
        }
        assert (
            rows(as_of_join(*input_dfs, ["key"], ("time", "at"), ties=ties, **measures))
            == expected
        )


def test_only_heavily_skewed_keys_are_flagged_as_hot(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN -1 WHEN id % 30 = 2 THEN -2 ELSE id END AS key"
    skewed_df = spark.range(3_000_000).selectExpr(key_expr)
    assert rows(
        skewed_df.filter(KeyGrouping.measure(skewed_df, ["key"]).is_hot).distinct()
    ) == [(None,), (-1,)]
    assert KeyGrouping.measure(skewed_df.limit(30_000), ["key"]).is_hot is None


def test_duplicate_hot_key_rows_get_unique_running_counts(spark, settings):
    duplicates_df = spark.range(500, numPartitions=5).selectExpr(
        "'hot' AS key", "0 AS time"
    )
    with settings(
        {HOT_KEY_ROWS: "10", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = KeyGrouping.measure(duplicates_df, ["key"]).running(
            duplicates_df, ["time"], ahead=earlier("sum", "1L")
        )
        assert rows(result_df, "ahead") == [
            (None,),
            *((count,) for count in range(1, 500)),
        ]


def test_duplicate_hot_key_rows_stay_distributed_across_partitions(spark):
    duplicates_df = spark.range(80_000, numPartitions=8).selectExpr(
        "'hot' AS key", "0 AS time"
    )
    result_df = KeyGrouping.measure(duplicates_df, ["key"]).running(
        duplicates_df, ["time"], ahead=earlier("sum", "1L")
    )
    assert (
        max(bag(result_df.selectExpr("spark_partition_id()", "ahead IS NULL")).values())
        <= 20_000
    )


def test_repeat_rows(spark):
    counts_df = make_df(
        spark, "name n", [("none", 0), ("one", 1), (None, 4), ("many", 13)]
    )
    assert bag(repeat_rows(counts_df, "n", chunk=4)) == {
        ("one",): 1,
        (None,): 4,
        ("many",): 13,
    }


@pytest.mark.parametrize(
    "limit, kept",
    [(2, [None, "a", "a"]), (1, [None, "a", "a", "b"])],
    ids=["few", "too many"],
)
def test_prefilter_keeps_all_matching_rows(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    df = make_df(spark, "key", [("a",), ("b",), (None,), ("a",)])
    assert (
        values(prefilter_by_keys(df, df.filter("NOT key <=> 'b'"), ["key"]), "key")
        == kept
    )


@pytest.mark.parametrize(
    "limit, join",
    [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")],
    ids=["few", "too many"],
)
def test_forced_prefilter_broadcasts_only_within_row_limit(
    spark, monkeypatch, settings, capsys, limit, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    df = make_df(spark, "key", [("a",), ("b",), (None,), ("a",)])
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = prefilter_by_keys(
            df, df.filter("NOT key <=> 'b'"), ["key"], always=True
        )
        assert values(filtered_df, "key") == [None, "a", "a"]
        filtered_df.explain()
    assert join in capsys.readouterr().out


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    shuffled_nodes = rng.sample(range(40), 40)
    graphs = {
        "ascending chain": list(zip(range(30), range(1, 31))),
        "shuffled chain": list(zip(shuffled_nodes, shuffled_nodes[1:])),
        "star on its greatest": [(leaf, 99) for leaf in range(-5, 60)],
        "tangle": [tuple(rng.sample(range(150), 2)) for _ in range(110)],
    }
    expected = []
    for name, edges in graphs.items():
        components = defaultdict(set)
        for edge in edges:
            merged = {*edge, *components[edge[0]], *components[edge[1]]}
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(members))
            for node, members in components.items()
            if node != min(members)
        ]
    edges = [
        (name, max(edge), min(edge))
        for name, graph_edges in graphs.items()
        for edge in graph_edges
    ]
    assert rows(
        connected_components(make_df(spark, "graph node root", edges), ["graph"])
    ) == sorted(expected)


@pytest.mark.parametrize(
    "crowd", [1000, 2], ids=["compared directly", "split repeatedly"]
)
def test_find_similar_pairs_matches_brute_force(spark, crowd):
    rng = Random(3)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    blocks = {
        "typos": {add_typos("maria aparecida da silva") for _ in range(120)},
        "numbered": {f"cliente {number} sem cadastro" for number in range(0, 1400, 11)},
        "dense": {
            "".join(rng.choices("ab😀", k=rng.randrange(1, 9))) for _ in range(160)
        },
    }
    expected = [
        (block, *sorted(pair), distance)
        for block, texts in blocks.items()
        for pair in combinations(texts, 2)
        if (distance := edit_distance(*pair)) <= 2
    ]
    texts_df = make_df(
        spark,
        "kind text",
        [(block, text) for block, texts in blocks.items() for text in texts],
    )
    actual = rows(find_similar_pairs(texts_df, ["kind"], crowd))
    assert sorted(
        (block, *sorted(pair), distance) for block, *pair, distance in actual
    ) == sorted(expected)


def test_near_duplicate_customers_match_brute_force(spark, messy, shop):
    long_name = "nota " * 300
    extra_customers = [
        customer(501, name=long_name + "a"),
        customer(502, name="B" + long_name),
        customer(503, name="İ" + long_name),
    ]
    customers = [
        (row["cnpj"], row["birth_ts"].date(), row["id"], row["name"].lower().strip(" "))
        for row in shop.add(
            shop_customers=messy.rows["shop_customers"] + extra_customers
        ).rows["shop_customers"]
        if None not in (row["id"], row["birth_ts"], row["name"])
        and row["name"].strip(" ")
    ]
    expected = {}
    for left, right in combinations(sorted(set(customers)), 2):
        if (
            left[:2] == right[:2]
            and left[2] < right[2]
            and (distance := edit_distance(left[3], right[3])) <= 2
        ):
            pair = (left[0], left[2], right[2])
            expected[pair] = min(distance, expected.get(pair, 2))
    assert rows(near_duplicate_customers_job(spark, shop)) == sorted(
        (*pair, min_dist) for pair, min_dist in expected.items()
    )
