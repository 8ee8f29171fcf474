"""Export pending targets as JSON documents for the sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from washline.functions.columns import quoted
from washline.operators.calendar import with_iso_timestamps
from washline.schemas import INT, SNAPSHOT_KEY, TARGET_KEY, STRING, struct
from washline.sources.folders import Folder
from washline.sources.inputs import InputSource
from washline.sources.tables import DataLossError, load_schema, save_schema
from washline.sources.workspace import Workspace

# JSON keys the sender expects for the standard payload fields. Custom fields keep their original names.
PAYLOAD_JSON_KEYS = {
    "birth_date": "birthDate",
    "registration_date": "registrationDate",
    "last_purchase_date": "lastPurchaseDate",
    "days_since_last_purchase": "daysSinceLastPurchase",
    "purchase_count": "purchaseCount",
    "total_spent": "totalSpent",
}

_ENVELOPE_SCHEMA = struct(
    customerId=STRING,
    name=STRING,
    phone=STRING,
    campaignType=STRING,
    status=STRING,
    attempts=INT,
    createdAt=STRING,
)

_JSON_OPTIONS = "map('ignoreNullFields', 'true', 'timeZone', 'UTC')"
_TO_JSON_SQL = f"to_json(struct({', '.join(_ENVELOPE_SCHEMA.names)}, data), {_JSON_OPTIONS}) AS document"


def document_schema(targets: DataFrame) -> StructType:
    """Return the schema of the targets' JSON documents."""
    payload_schema = targets.schema["data"].dataType
    json_fields = {
        PAYLOAD_JSON_KEYS.get(field.name, field.name): field.dataType
        for field in payload_schema
    }
    if len(json_fields) < len(payload_schema):
        raise ValueError(
            f"a payload field takes the document name of a standard one: {payload_schema.names}"
        )
    return struct(_ENVELOPE_SCHEMA, data=struct(**json_fields))


def target_documents(targets: DataFrame) -> DataFrame:
    """Return each pending target's document path and single-line JSON document, omitting null fields."""
    name_pairs = zip(
        targets.schema["data"].dataType.names,
        document_schema(targets)["data"].dataType.names,
    )
    payload_sql = ", ".join(
        f"data.{quoted(field)} AS {quoted(json_key)}" for field, json_key in name_pairs
    )
    pending = with_iso_timestamps(
        targets.filter("status = 'pending'"), {"createdAt": "created_at"}
    ).selectExpr(
        *TARGET_KEY,
        "customer_id AS customerId",
        "name",
        "phone",
        "campaign_type AS campaignType",
        "status",
        "attempts",
        "createdAt",
        f"struct({payload_sql}) AS data",
    )
    path_sql = "concat('users/', tenant_id, '/campaigns/', campaign_type, '/targets/', customer_id) AS path"
    return pending.selectExpr(*TARGET_KEY, path_sql, _TO_JSON_SQL)


def write_documents(documents: DataFrame, schema: StructType, folder: Folder) -> None:
    """Write JSON Lines partitioned by account and campaign, then verify the round trip by count and checksum."""
    lines = documents.select(*SNAPSHOT_KEY, "document").hint("rebalance", *SNAPSHOT_KEY)
    lines.write.partitionBy(*SNAPSHOT_KEY).text(folder.path)
    save_schema(folder, schema)
    expected = _checksum(documents)
    actual = _checksum(read_documents(folder).selectExpr(*SNAPSHOT_KEY, _TO_JSON_SQL))
    if actual != expected:
        raise DataLossError(
            f"{folder.path} does not hold the {expected[0]} documents that were written; found {actual[0]}"
        )


def read_documents(folder: Folder) -> DataFrame:
    """Read and parse exported documents, including their account and campaign partition columns."""
    schema = struct(load_schema(folder), tenant_id=STRING, campaign_type=STRING)
    return folder.spark.read.json(folder.path, schema, mode="FAILFAST").fillna(
        "", SNAPSHOT_KEY
    )


def export_target_documents_job(
    spark: SparkSession, data: InputSource, *, out_dir: str | None = None
) -> DataFrame:
    """Export pending targets in the JSON format that the sender expects.

    The ``target_documents`` output is partitioned by account and campaign, and replaces the previous export only after
    it has been read back and verified. Returns each document with its path.
    """
    workspace = Workspace.at(spark, data, out_dir)
    targets = workspace.inputs.stored_targets()
    documents = target_documents(targets)
    with workspace.versions("target_documents").publishing() as folder:
        write_documents(documents, document_schema(targets), folder)
    return documents


def _checksum(documents: DataFrame) -> tuple[int, int | None]:
    return tuple(
        documents.selectExpr(
            "count(*)", "bit_xor(xxhash64(tenant_id, campaign_type, document))"
        ).first()
    )
