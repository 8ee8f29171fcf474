"""Input tables, each stored under one root as ``<name>.parquet``: a file, a flat directory or a partitioned one."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from washline import schemas
from washline.session import configure
from washline.sources.folders import Folder
from washline.sources.tables import Table

# Each table's schema, and its partition columns when stored partitioned.
TABLE_LAYOUTS = {
    "tenants": (schemas.TENANTS_SCHEMA, []),
    "run_requests": (schemas.REQUESTS_SCHEMA, []),
    "shop_customers": (schemas.CUSTOMERS_SCHEMA, ["cnpj"]),
    "shop_sales": (schemas.SALES_SCHEMA, ["cnpj"]),
    "message_history": (schemas.HISTORY_SCHEMA, schemas.CAMPAIGN),
    "message_feed": (schemas.FEED_SCHEMA, []),
    "stored_targets": (schemas.TARGETS_SCHEMA, schemas.SNAPSHOT_KEY),
    "holdout_log": (schemas.DRAWS_SCHEMA, []),
    "sales_feed": (schemas.SALES_FEED_SCHEMA, []),
}


def get_input_table(folder: Folder, name: str) -> Table:
    """Return the input table ``name`` located under ``folder``."""
    return Table(folder / f"{name}.parquet", *TABLE_LAYOUTS[name])


@dataclass(frozen=True)
class Inputs:
    """A job's input tables. They are opened lazily, so only the tables a job uses need to exist.

    Creating an instance applies the library's session defaults; see :func:`washline.session.configure`.
    """

    spark: SparkSession
    data_dir: str
    businesses: Sequence[str] | DataFrame | None = None
    readers: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)
    streams: Mapping[str, Callable[[DataStreamReader], DataFrame]] = field(
        default_factory=dict
    )

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def of(cls, spark: SparkSession, source: InputSource) -> Inputs:
        """Create inputs from a directory path, or return ``source`` unchanged if it is already an ``Inputs``."""
        return source if isinstance(source, Inputs) else cls(spark, fspath(source))

    def of_businesses(self, businesses: Sequence[str] | DataFrame | None) -> Inputs:
        """Restrict customers, sales and history to ``businesses``: a list, or a DataFrame with a ``cnpj`` column."""
        return self if businesses is None else replace(self, businesses=businesses)

    def reading(self, **readers: Callable[[], DataFrame]) -> Inputs:
        """Override batch sources, e.g. ``inputs.reading(shop_sales=lambda: spark.table("sales"))``."""
        return replace(self, readers={**self.readers, **_validate_table_names(readers)})

    def streaming(self, **streams: Callable[[DataStreamReader], DataFrame]) -> Inputs:
        """Override streaming sources, e.g. ``inputs.streaming(shop_sales=lambda reader: reader.table("sales"))``."""
        return replace(self, streams={**self.streams, **_validate_table_names(streams)})

    def tenants(self) -> DataFrame:
        return self._read("tenants")

    def requests(self) -> DataFrame:
        return self._read("run_requests")

    def customers(self) -> DataFrame:
        return self.business_table("shop_customers")

    def sales(self) -> DataFrame:
        return self.business_table("shop_sales")

    def history(self) -> DataFrame:
        return self.business_table("message_history")

    def feed(self) -> DataFrame:
        return self._read("message_feed")

    def stored_targets(self) -> DataFrame:
        return self._read("stored_targets")

    def draws(self) -> DataFrame:
        return self.business_table("holdout_log")

    def business_table(self, name: str) -> DataFrame:
        """Read a table keyed by business, filtered to the selected businesses."""
        return self.in_view(self._read(name))

    def own_table(self, name: str) -> Table | None:
        """Where a table lies in the input folder, unless it is read from another source."""
        return None if name in self.readers else get_input_table(self._folder, name)

    def in_view(self, df: DataFrame) -> DataFrame:
        """Filter a DataFrame with a ``cnpj`` column to the selected businesses."""
        if self.businesses is None:
            return df
        if isinstance(self.businesses, DataFrame):
            return df.join(self.businesses, "cnpj", "left_semi")
        return df.filter(col("cnpj").isin(list(self.businesses)))

    def feed_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream("message_feed", files_per_batch)

    def sales_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream("shop_sales", files_per_batch)

    def app_sales_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream("sales_feed", files_per_batch)

    def requests_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream("run_requests", files_per_batch)

    def _stream(self, name: str, files_per_batch: int | None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if name in self.streams:
            return self.streams[name](reader)
        if name in self.readers:
            raise ValueError(
                f"{name} is read from another source, so its stream has to be given to Inputs.streaming"
            )
        table = get_input_table(self._folder, name)
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        path = (
            (self._folder / f"{{{name}.parquet}}").path
            if table.folder.is_file()
            else table.folder.path
        )
        return table.as_declared(reader.schema(table.schema).parquet(path))

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.data_dir)

    def _read(self, name: str) -> DataFrame:
        return (
            self.readers[name]()
            if name in self.readers
            else get_input_table(self._folder, name).read()
        )


InputSource = str | PathLike | Inputs


def _validate_table_names(sources: Mapping[str, Callable]) -> Mapping[str, Callable]:
    if unknown := sources.keys() - TABLE_LAYOUTS.keys():
        raise ValueError(f"no such input tables: {sorted(unknown)}")
    return sources
