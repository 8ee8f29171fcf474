"""A Parquet table with a declared schema and optional Hive-style partitioning."""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from washline.functions.columns import any_of, quoted
from washline.schemas import STRING, struct
from washline.sources.folders import Folder

log = logging.getLogger(__name__)

# Partition values that are valid directory names on any file system, even fully escaped, and round-trip through Spark.
_SAFE_PARTITION_VALUE_PATTERN = r"\A(?!__HIVE_DEFAULT_PARTITION__)[\x20-\x7D]{0,64}\z"
_HASH_PREFIX = "~"


class DataLossError(RuntimeError):
    """Raised when the data read back does not account for all rows that should have been written."""


@dataclass(frozen=True)
class Table:
    """A table's location, schema and partition columns. Concurrent writers are not supported.

    With ``gather``, writes rebalance by the partition columns so that tasks do not each write a small file to every
    partition. Disable it to skip the shuffle when writing a single partition. Rows within a file are sorted by
    ``sort_by`` to enable data skipping on those columns.

    With ``any_keys``, string partition values that are too long or unsafe for a directory name are hashed. The
    originals are stored in the ``verbatim`` column and restored on read. ``options`` are passed to the Parquet reader.
    """

    folder: Folder
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    gather: bool = True
    any_keys: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the full table. Filters on the partition columns benefit from partition pruning."""
        return self.as_declared(self._reader().parquet(self.folder.path))

    def read_folders(self, folders: Sequence[Folder]) -> DataFrame:
        """Read the given partition directories without listing the rest of the table."""
        if not folders:
            return self.empty()
        reader = self._reader().option("basePath", self.folder.path)
        return self.as_declared(reader.parquet(*(folder.path for folder in folders)))

    def read_partitions(self, keys: Iterable[tuple[str, ...]]) -> DataFrame:
        """Read only the partitions whose leading partition column values match one of ``keys``."""
        return self.read_folders(
            [
                folder
                for folder in map(self.folder_of, sorted(set(keys)))
                if folder.exists()
            ]
        )

    def folder_of(self, key: Sequence[str]) -> Folder:
        """Return the directory Spark uses for the given values of the leading partition columns."""
        catalog_utils = getattr(
            self.folder.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return self.folder / "/".join(
            map(catalog_utils.getPartitionPathString, self.partition_by, key)
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read() if self.folder.exists() else self.empty()

    def empty(self) -> DataFrame:
        return self.folder.spark.createDataFrame([], self.schema).limit(0)

    def as_declared(self, df: DataFrame) -> DataFrame:
        """Restore column order and partition values: Spark puts partition columns last and reads ``''`` as null."""
        if df.columns == self.schema.names:
            return df
        if self._text_keys:
            df = df.fillna("", self._text_keys)
        if self.any_keys:
            # Use two scans so that partition pruning still applies to the unhashed one, which covers nearly all rows.
            is_hashed = any_of(
                col(name).startswith(_HASH_PREFIX) for name in self._text_keys
            )
            restored_df = df.filter(is_hashed).withColumns(
                {name: col("verbatim")[name] for name in self._text_keys}
            )
            df = df.filter(~is_hashed).unionByName(restored_df)
        return df.selectExpr(*map(quoted, self.schema.names))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without committing leftover task output from an interrupted write."""
        # Hadoop commits every completed task under the application attempt ID, which is otherwise always 0.
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").save(self.folder.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, once all tasks have succeeded."""
        if not self.partition_by:
            raise ValueError(f"{self.folder.path} has no partitions to replace")
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.folder.path)

    def empty_partitions(self, df: DataFrame) -> None:
        """Truncate all partitions present in ``df`` in a single write.

        Dynamic overwrite only replaces partitions that receive a file, so each one gets a marker file. The marker is
        not Parquet, and readers ignore it because of its leading underscore.
        """
        markers_df = (
            self._with_folder_names(df)
            .select(*self.partition_by)
            .distinct()
            .withColumn("value", lit(""))
        )
        writer = markers_df.write.partitionBy(*self.partition_by).option(
            "mapreduce.output.basename", "_EMPTY"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
            self.folder.path
        )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends exactly once. No other writer may ever write to the table."""
        writer = (
            self._arranged(df)
            .writeStream.format("parquet")
            .option("path", self.folder.path)
        )
        return writer.partitionBy(*self.partition_by)

    @property
    def _text_keys(self) -> list[str]:
        return [
            name for name in self.partition_by if self.schema[name].dataType == STRING
        ]

    def _reader(self) -> DataFrameReader:
        extra_fields = (
            {"verbatim": struct(**dict.fromkeys(self._text_keys, STRING))}
            if self.any_keys
            else {}
        )
        return self.folder.spark.read.schema(
            struct(self.schema, **extra_fields)
        ).options(**self.options)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        log.info("writing %s", self.folder.path)
        return (
            self._arranged(df).write.format("parquet").partitionBy(*self.partition_by)
        )

    def _with_folder_names(self, df: DataFrame) -> DataFrame:
        if not self.any_keys:
            return df
        needs_hashing = any_of(
            ~col(name).rlike(_SAFE_PARTITION_VALUE_PATTERN) for name in self._text_keys
        )
        encoded_columns = {
            name: _encode_partition_value(col(name)) for name in self._text_keys
        }
        return df.withColumns(
            {
                "verbatim": when(needs_hashing, F.struct(*self._text_keys)),
                **encoded_columns,
            }
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = self._with_folder_names(df.selectExpr(*map(quoted, self.schema.names)))
        if self.partition_by and self.gather:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", *self.partition_by)
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else df
        )


def save_schema(folder: Folder, schema: StructType) -> None:
    """Write ``_schema.json`` for a dataset whose schema is not known in advance."""
    (folder / "_schema.json").write_bytes(schema.json().encode())


def load_schema(folder: Folder) -> StructType:
    return StructType.fromJson(json.loads((folder / "_schema.json").read_bytes()))


def _encode_partition_value(value: Column) -> Column:
    return when(value.rlike(_SAFE_PARTITION_VALUE_PATTERN), value).otherwise(
        concat(lit(_HASH_PREFIX), sha2(value, 256))
    )
