"""A job's output directory. Jobs that use the same directory share state."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from washline.schemas import EXPORTED_CUSTOMERS_SCHEMA
from washline.session import shared_checkpoint_dir
from washline.sources.businesses import BUSINESS_TABLES, BusinessTables
from washline.sources.folders import Folder, VersionedOutput
from washline.sources.history import HistoryTable
from washline.sources.inputs import InputSource, Inputs
from washline.sources.tables import Table
from washline.sources.targets import TargetTable


class Workspace:
    """Stores the live targets and history, streaming checkpoints, quarantined rows, reports and models.

    The input directory is never modified. Targets and history are copied from the input tables on first write, after
    which :attr:`inputs` reads from the copies. Without ``out_dir``, the job writes to a new directory under the
    session's shared checkpoint directory, making it an isolated dry run.
    """

    def __init__(self, given: Inputs, out_dir: str | None = None) -> None:
        if given.businesses is not None:
            raise ValueError(
                "a workspace needs the inputs of all businesses, or it would lose the others' rows"
            )
        self.spark = given.spark
        self.folder = Folder(
            self.spark,
            str(
                out_dir
                or f"{shared_checkpoint_dir(self.spark)}/washline-{uuid.uuid4().hex}"
            ),
        )
        self.history = HistoryTable(self.folder / "history", given.history)
        self.imported_customers = Table(
            self.folder / "imported_customers",
            EXPORTED_CUSTOMERS_SCHEMA,
            ["cnpj"],
            any_keys=True,
        )
        self.inputs = given.reading(
            shop_customers=self._current_customers,
            message_history=self.history.read,
            stored_targets=self._current_targets,
        )
        self._given = given
        self._targets = TargetTable(self.folder / "targets")

    @classmethod
    def at(
        cls, spark: SparkSession, data: InputSource, out_dir: str | None = None
    ) -> Workspace:
        """Return the workspace in ``out_dir``, backed by the input tables in ``data``."""
        return cls(Inputs.of(spark, data), out_dir)

    def open_targets(self) -> TargetTable:
        """Open the targets table for writing."""
        return self._targets.open(self._given.stored_targets)

    def stamps(self) -> dict[str, str | None]:
        """Return file fingerprints for the customers, sales and history tables, with ``None`` where unknown."""
        tables = {name: self._given.own_table(name) for name in BUSINESS_TABLES}
        fingerprints = {
            name: table and table.folder.stamp() for name, table in tables.items()
        }
        if self.imported_customers.folder.exists():
            fingerprints["shop_customers"] = None
        if fingerprints["message_history"] is not None:
            fingerprints["message_history"] += self.history.folder.stamp()
        return fingerprints

    def business_tables(self) -> BusinessTables:
        """Return the tables partitioned by business, preferring an up-to-date ``by_business`` copy over the source."""
        override_folders = {
            "shop_customers": self.imported_customers.folder,
            "message_history": self.history.folder,
        }
        source_tables = {
            name: table
            for name in BUSINESS_TABLES
            if (table := self._given.own_table(name))
            and (table.folder / "cnpj=*").has_matches()
            if name not in override_folders or not override_folders[name].exists()
        }
        latest_copy = self.versions("by_business").latest()
        copied_tables = (
            BusinessTables.of_copy(latest_copy, self.stamps())
            if latest_copy
            else BusinessTables()
        )
        return BusinessTables(
            {**source_tables, **copied_tables.tables}, copied_tables.expected
        )

    def versions(self, name: str) -> VersionedOutput:
        """Return the versioned output called ``name``."""
        return VersionedOutput(self.folder / name)

    def save(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> Table:
        """Write ``df`` as a new version of the output ``name``."""
        with self.versions(name).publishing() as version:
            table = Table(version, df.schema, partition_by, gather=gather)
            table.append(df)
        return table

    def save_once(self, name: str, df: DataFrame) -> Table:
        """Write ``df`` as the output ``name`` unless it already exists, and return the stored table."""
        version = self.versions(name).latest()
        return self.save(name, df) if version is None else Table(version, df.schema)

    def _current_customers(self) -> DataFrame:
        """Return the imported customers, falling back to the source table for businesses that have none."""
        if not self.imported_customers.folder.exists():
            return self._given.customers()
        imported_df = self.imported_customers.read()
        source_table = self._given.own_table("shop_customers")
        if source_table and not source_table.folder.exists():
            return imported_df
        fallback_df = self._given.customers().join(
            imported_df.select("cnpj").distinct(), "cnpj", "left_anti"
        )
        return imported_df.unionByName(
            fallback_df.withColumn("id", col("id").cast("string"))
        )

    def _current_targets(self) -> DataFrame:
        return (
            self._targets.read()
            if self._targets.exists()
            else self._given.stored_targets()
        )
