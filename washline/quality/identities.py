"""Entity resolution for customer records of the same person or household, which cause duplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from washline.functions.columns import alias_expressions
from washline.functions.dates import utc_day
from washline.functions.identifiers import (
    dialling_number,
    has_nonzero_digit,
    normalize_cpf,
)
from washline.operators.components import connected_components
from washline.operators.edit_distance import MAX_BUCKET_SIZE, find_similar_pairs
from washline.operators.skew import lookup
from washline.session import checkpoint_to_storage, shuffle_partitions
from washline.sources.inputs import InputSource, Inputs

# Target chunk size for ids that share a name. Limits each row to the order of ten thousand pairs when exploded.
IDS_PER_CHUNK = 128


def near_duplicate_customers(
    customers: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return id pairs with the same business and birth date whose names are within edit distance 2, ignoring case."""
    return (
        matching_id_pairs(customers, max_bucket_size)
        .groupBy("cnpj", "id_a", "id_b")
        .agg(*alias_expressions(distance="min(distance)"))
    )


def matching_id_pairs(
    customers: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return each near-duplicate id pair once per pair of matching names, with the edit ``distance`` between them.

    Matching runs on distinct names, and only the matches are joined back to ids. A placeholder birth date shared by
    thousands of customers therefore costs no more than the pairs it actually produces. To handle skew, the ids of a
    frequent name are split into chunks, and chunk pairs are repartitioned across all tasks before being exploded.
    """
    blocking_key = ["cnpj", "born"]
    customer_names = checkpoint_to_storage(
        customers.filter("id IS NOT NULL AND birth_ts IS NOT NULL")
        .select(
            "cnpj",
            utc_day("birth_ts").alias("born"),
            *alias_expressions(text="trim(lower(name))"),
            "id",
        )
        .filter("text != ''")
        .distinct()
    )
    name_counts = customer_names.groupBy(*blocking_key, "text").agg(
        *alias_expressions(n_ids="count(*)")
    )
    exact_matches = name_counts.filter("n_ids > 1").selectExpr(
        *blocking_key, "text AS text_a", "text AS text_b", "0 AS distance"
    )
    matches = find_similar_pairs(
        name_counts, blocking_key, max_bucket_size
    ).unionByName(exact_matches)
    name_key = [*blocking_key, "text"]
    num_partitions = shuffle_partitions(customers.sparkSession)
    chunk = expr(f"pmod(xxhash64(id), ceil(n_ids / {IDS_PER_CHUNK})) AS chunk")
    chunks = checkpoint_to_storage(
        lookup(customer_names, name_counts, name_key)
        .groupBy(*name_key, chunk)
        .agg(*alias_expressions(ids="collect_list(id)"))
    )
    for side in "ab":
        side_chunks = chunks.selectExpr(
            *blocking_key,
            *(f"{column} AS {column}_{side}" for column in ("text", "chunk", "ids")),
        )
        # Repartition explicitly: Spark sizes tasks by their input and does not account for the fan-out of these rows.
        joined = lookup(side_chunks, matches, [*blocking_key, f"text_{side}"])
        matches = joined.repartition(
            num_partitions,
            *(column for column in joined.columns if not column.startswith("ids_")),
        )
    within_chunk = "text_a = text_b AND chunk_a = chunk_b"
    return (
        matches.filter("text_a != text_b OR chunk_a <= chunk_b")
        .selectExpr(
            "cnpj",
            "distance",
            f"{within_chunk} AS within_chunk",
            "ids_b",
            "explode(ids_a) AS a",
        )
        .selectExpr("cnpj", "distance", "within_chunk", "a", "explode(ids_b) AS b")
        .filter("IF(within_chunk, a < b, a != b)")
        .selectExpr("cnpj", "least(a, b) AS id_a", "greatest(a, b) AS id_b", "distance")
    )


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster ids by shared CPF or phone, and return each id with its cluster's minimum id and size.

    All-zero placeholders are ignored. Ids that share a value are linked to their minimum id rather than pairwise,
    so the number of edges grows linearly with the number of records.
    """
    records = customers.filter("id IS NOT NULL")
    identifier_key = ["cnpj", "kind", "value"]
    phone = when(has_nonzero_digit("phone"), dialling_number())
    identifiers = (
        records.select("cnpj", "id", normalize_cpf().alias("cpf"), phone.alias("phone"))
        .unpivot(["cnpj", "id"], None, "kind", "value")
        .filter("value IS NOT NULL")
    )
    shared_identifiers = (
        identifiers.groupBy(*identifier_key)
        .agg(*alias_expressions(root="min(id)", greatest="max(id)"))
        .filter("root < greatest")
    )
    edges = (
        lookup(identifiers, shared_identifiers, identifier_key)
        .filter("id > root")
        .selectExpr("cnpj", "id AS node", "root")
        .distinct()
    )
    components = connected_components(edges, ["cnpj"]).selectExpr(
        "cnpj", "node AS id", "root AS cluster_id"
    )
    cluster_sizes = components.groupBy("cnpj", "cluster_id").agg(
        *alias_expressions(cluster_size="count(*) + 1")
    )
    members = (
        records.selectExpr("cnpj", "id", "id AS cluster_id")
        .unionByName(components)
        .groupBy("cnpj", "id")
        .agg(*alias_expressions(cluster_id="min(cluster_id)"))
    )
    members_with_size = lookup(members, cluster_sizes, ["cnpj", "cluster_id"], "left")
    return members_with_size.selectExpr(
        "cnpj", "id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )


def near_duplicate_customers_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find likely duplicate customers by fuzzy name matching.

    Campaigns would message both ids in a pair. Returns one row per pair with the same business and birth date and
    names within edit distance 2.
    """
    return near_duplicate_customers(Inputs.of(spark, data).customers())


def customer_identity_clusters_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Cluster customer ids that belong to the same person or household.

    Ids that share a phone or CPF are linked transitively. Returns one row per id with its cluster id and cluster
    size.
    """
    return customer_identity_clusters(Inputs.of(spark, data).customers())
