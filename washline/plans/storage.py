"""Load the large tables into the output directory: copies partitioned by business, and customers from raw exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from washline.schemas import STRING, struct
from washline.session import run_concurrently, stored
from washline.sources.businesses import get_inventory_table, partition_by_business
from washline.sources.exports import read_export_lines, parse_export
from washline.sources.inputs import InputSource
from washline.sources.tables import DataLossError, Table
from washline.sources.workspace import Workspace

QUARANTINED_LINES_SCHEMA = struct(cnpj=STRING, outcome=STRING, line=STRING)


def import_customers(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Overwrite the imported customer and quarantine partitions of every business present in the exported ``lines``.

    Returns one row per line, read back after the write, with its ``outcome`` and, if ``ok``, the customer fields.
    """
    parsed = parse_export(lines, "shop_customers")
    outcome = expr("IF(outcome != 'bad_json' AND id IS NULL, 'no_id', outcome)")
    classified = stored(
        parsed.withColumns(
            {"outcome": outcome, "line": when(outcome != "ok", col("line"))}
        )
    )
    businesses = classified.select("cnpj").distinct()

    def overwrite_partitions(table: Table, df: DataFrame) -> DataFrame:
        table.replace_partitions(df)
        table.empty_partitions(businesses.subtract(df.select("cnpj")))
        return table.read().join(businesses, "cnpj", "left_semi")

    quarantine = Table(
        workspace.folder / "quarantined_customers",
        QUARANTINED_LINES_SCHEMA,
        ["cnpj"],
        any_keys=True,
    )
    imported, rejected, n_lines = run_concurrently(
        workspace.spark,
        lambda: overwrite_partitions(
            workspace.imported_customers, classified.filter("outcome = 'ok'")
        ),
        lambda: overwrite_partitions(quarantine, classified.filter("outcome != 'ok'")),
        lines.count,
    )
    customers = imported.selectExpr(
        "cnpj", "'ok' AS outcome", "id AS customer_id", "* EXCEPT (cnpj, id)"
    )
    result = customers.unionByName(rejected.drop("line"), allowMissingColumns=True)
    if (n_written := result.count()) != n_lines:
        raise DataLossError(
            f"{n_written} rows were imported or quarantined, but the exports have {n_lines} lines"
        )
    return result


def scan_business_tables_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    cnpjs: Sequence[str] | None = None,
) -> DataFrame:
    """Write copies of customers, sales and history partitioned by business.

    The copies are stored in the ``by_business`` output. While a source table is unchanged, runs on this output
    directory read its copy, so each account scans only its own files. Returns the written row counts and time ranges
    per table and business, for all businesses or for ``cnpjs``.
    """
    workspace = Workspace.at(spark, data, out_dir)
    with workspace.versions("by_business").publishing() as version_dir:
        partition_by_business(workspace.inputs, version_dir, workspace.stamps())
    return workspace.inputs.of_businesses(cnpjs).in_view(
        get_inventory_table(version_dir).read()
    )


def import_customer_exports_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Load the businesses' JSON customer exports and quarantine invalid lines.

    Reads ``CNPJ_<cnpj>_RAW/clientes`` under ``source``, which defaults to the input directory. IDs of any format are
    kept as strings. Later jobs on this output directory read those businesses' customers from ``imported_customers``.
    Lines that are not JSON objects, lack an ID or have an unparseable timestamp are written verbatim to
    ``quarantined_customers``. Returns one row per line.
    """
    workspace = Workspace.at(spark, data, out_dir)
    return import_customers(
        workspace,
        read_export_lines(spark, source or workspace.inputs.data_dir, "shop_customers"),
    )
