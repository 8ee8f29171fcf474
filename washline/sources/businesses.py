"""Customers, sales and history partitioned by business, for per-business reads and failure isolation."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, xxhash64

from washline.functions.columns import alias_expressions
from washline.operators.skew import MAX_COLLECTED_VALUES, collect_distinct_if_small
from washline.schemas import TIMESTAMP, LONG, STRING, struct
from washline.session import run_concurrently
from washline.sources.folders import Folder
from washline.sources.inputs import Inputs, get_input_table
from washline.sources.tables import DataLossError, Table

# Tables keyed by business, mapped to their timestamp column.
BUSINESS_TABLES = {
    "shop_customers": "registered_ts",
    "shop_sales": "sold_at",
    "message_history": "sent_at",
}

INVENTORY_SCHEMA = struct(
    table_name=STRING,
    cnpj=STRING,
    n_rows=LONG,
    n_untimed=LONG,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
)

# Error messages keyed by (table name, cnpj).
PartitionErrors = Mapping[tuple[str, str], str]

_SOURCE_METADATA_FILE = "_origin.json"
_IGNORE_BAD_FILES_OPTIONS = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary, cnpj string"
)
_MAX_EMPTY_FILE_BYTES = 1 << 16


def partition_by_business(
    inputs: Inputs, folder: Folder, fingerprints: Mapping[str, str | None] | None = None
) -> Inputs:
    """Copy the business tables, partitioned by business and sorted by time, and return inputs that read the copy.

    Also writes an inventory and the source ``fingerprints``, which :meth:`BusinessTables.of_copy` uses to detect
    stale tables.
    """

    def copy_table(name: str) -> Table:
        df = inputs.business_table(name)
        table = replace(_get_partitioned_table(folder, name), schema=df.schema)
        table.append(df)
        return table

    copied_tables = run_concurrently(
        inputs.spark, *(partial(copy_table, name) for name in BUSINESS_TABLES)
    )
    partitioned_inputs = BusinessTables(
        dict(zip(BUSINESS_TABLES, copied_tables))
    ).read_by(inputs)
    get_inventory_table(folder).append(compute_table_inventory(partitioned_inputs))
    (folder / _SOURCE_METADATA_FILE).write_bytes(
        json.dumps(fingerprints or {}).encode()
    )
    return partitioned_inputs


def compute_table_inventory(inputs: Inputs) -> DataFrame:
    """Compute the row count, null timestamp count and timestamp range for each table and business."""
    timestamp_dfs = (
        inputs.business_table(name).selectExpr(
            f"'{name}' AS table_name", "cnpj", f"{column} AS ts"
        )
        for name, column in BUSINESS_TABLES.items()
    )
    return (
        reduce(DataFrame.unionByName, timestamp_dfs)
        .groupBy("table_name", "cnpj")
        .agg(
            *alias_expressions(
                n_rows="count(*)",
                n_untimed="count_if(ts IS NULL)",
                first_ts="min(ts)",
                last_ts="max(ts)",
            )
        )
    )


def get_inventory_table(copy_dir: Folder) -> Table:
    """Return the inventory table recorded when the partitioned copy was written."""
    return Table(copy_dir / "inventory", INVENTORY_SCHEMA)


@dataclass(frozen=True)
class BusinessTables:
    """Tables partitioned by business, with the expected ``n_rows`` per business where known."""

    tables: Mapping[str, Table] = field(default_factory=dict)
    expected: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of_copy(
        cls, copy_dir: Folder, fingerprints: Mapping[str, str | None]
    ) -> BusinessTables:
        """Load the copied tables whose source ``fingerprints`` have not changed since the copy was written."""
        saved_fingerprints = json.loads((copy_dir / _SOURCE_METADATA_FILE).read_bytes())
        unchanged_tables = [
            name
            for name, value in fingerprints.items()
            if value is not None and saved_fingerprints.get(name) == value
        ]
        inventory_df = get_inventory_table(copy_dir).read()
        expected = {
            name: inventory_df.filter(col("table_name") == name).select(
                "cnpj", "n_rows"
            )
            for name in unchanged_tables
        }
        return cls(
            {name: _get_partitioned_table(copy_dir, name) for name in unchanged_tables},
            expected,
        )

    def read_by(self, inputs: Inputs, errors: PartitionErrors | None = None) -> Inputs:
        """Return a copy of ``inputs`` that reads these tables, excluding the partitions in ``errors``.

        If ``inputs`` is restricted to a list of businesses, only their partition directories are listed.
        """

        def read_table(name: str) -> DataFrame:
            excluded_cnpjs = [
                cnpj for table_name, cnpj in errors or () if table_name == name
            ]
            df = _read_selected_businesses(self.tables[name], inputs)
            return (
                df.filter(~col("cnpj").isin(excluded_cnpjs)) if excluded_cnpjs else df
            )

        return inputs.reading(
            **{name: partial(read_table, name) for name in self.tables}
        )

    def missing_rows(self, inputs: Inputs) -> PartitionErrors:
        """Find partitions whose Parquet footer row counts differ from the expected counts.

        This detects missing files, which raise no error on read.
        """
        errors = {}
        for name, expected_df in self.expected.items():
            actual_df = (
                _read_selected_businesses(
                    replace(self.tables[name], options=_IGNORE_BAD_FILES_OPTIONS),
                    inputs,
                )
                .groupBy("cnpj")
                .count()
            )
            mismatched_df = (
                inputs.in_view(expected_df)
                .join(actual_df, "cnpj", "full")
                .fillna(0)
                .filter("count != n_rows")
            )
            errors |= _build_partition_errors(
                name,
                mismatched_df,
                "format_string('%d rows instead of %d', count, n_rows)",
            )
        return errors

    def unreadable_files(self, inputs: Inputs) -> PartitionErrors:
        """The businesses with a file that cannot be read to its end. This decodes every row, all businesses at once."""
        errors = {}
        for name, table in self.tables.items():
            file_col = col("_metadata.file_path").alias("file")
            reader = inputs.spark.read.options(**_IGNORE_BAD_FILES_OPTIONS)
            df = inputs.in_view(
                reader.load(table.folder.path, "parquet", table.schema)
                .select("*", file_col)
                .fillna("", "cnpj")
            )
            footer_counts_df = df.groupBy("file").count()
            decoded_counts_df = df.groupBy("file").agg(
                count_if(xxhash64(*df.columns) >= -(2**63)).alias("count")
            )
            files_df = inputs.in_view(
                reader.load(table.folder.path, "binaryFile", _BINARY_FILE_SCHEMA)
                .select("*", file_col)
                .fillna("", "cnpj")
            )
            small_files_df = files_df.filter(f"length < {_MAX_EMPTY_FILE_BYTES}").join(
                footer_counts_df, "file", "left_anti"
            )
            empty_files_df = small_files_df.filter(
                "startswith(content, binary('PAR1')) AND endswith(content, binary('PAR1'))"
            )
            valid_files_df = (
                footer_counts_df.intersect(decoded_counts_df)
                .select("file")
                .union(empty_files_df.select("file"))
            )
            corrupt_df = (
                files_df.join(valid_files_df, "file", "left_anti")
                .groupBy("cnpj")
                .agg(F.min("file").alias("file"))
            )
            errors |= _build_partition_errors(
                name, corrupt_df, "concat('cannot read ', file)"
            )
        return errors


def _get_partitioned_table(folder: Folder, name: str) -> Table:
    return replace(
        get_input_table(folder, name),
        partition_by=["cnpj"],
        sort_by=[BUSINESS_TABLES[name]],
    )


def _read_selected_businesses(table: Table, inputs: Inputs) -> DataFrame:
    if inputs.businesses is None or isinstance(inputs.businesses, DataFrame):
        return inputs.in_view(table.read())
    return table.read_partitions([(cnpj,) for cnpj in inputs.businesses])


def _build_partition_errors(
    name: str, failed_df: DataFrame, cause_expr: str
) -> PartitionErrors:
    failures = collect_distinct_if_small(
        failed_df.selectExpr("cnpj", f"{cause_expr} AS cause"), ["cnpj", "cause"]
    )
    if failures is None:
        raise DataLossError(
            f"{name} is damaged for more than {MAX_COLLECTED_VALUES} businesses"
        )
    return {(name, cnpj): f"{name}: {cause}" for cnpj, cause in failures}
