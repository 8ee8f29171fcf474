"""The targets table, which stores one replaceable snapshot of recipients per account and campaign."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from washline.operators.skew import collect_distinct_if_small, lookup
from washline.schemas import PAYLOAD_SCHEMA, SNAPSHOT_KEY, TARGETS_SCHEMA, struct
from washline.sources.folders import Folder, VersionedOutput
from washline.sources.tables import Table, load_schema, save_schema

# How to handle an existing snapshot when its new audience is empty.
OnEmpty = Literal["keep", "clear"]
ON_EMPTY_CHOICES = get_args(OnEmpty)

_FILLING = "_FILLING"
_FILLED = "_FILLED"
_APPLIED = "_APPLIED"


def scan_targets(
    targets_df: DataFrame, tenant_id: str | None = None, campaign: str | None = None
) -> DataFrame:
    """Filter targets by account and campaign, each optional. Other snapshots' partitions are pruned."""
    for column, value in zip(SNAPSHOT_KEY, (tenant_id, campaign)):
        if value is not None:
            targets_df = targets_df.filter(col(column) == value)
    return targets_df


class TargetTable:
    """Targets partitioned by account and campaign, updated only through dynamic partition overwrite.

    The ``data`` struct holds the standard payload fields plus any added by campaigns. Its schema is stored with the
    table so that reads do not have to merge the schemas of all files.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._payloads = VersionedOutput(folder / "_payload")
        self._rewrites = VersionedOutput(folder / "_rewrites")

    def exists(self) -> bool:
        """Return whether the table exists. An incomplete initial load does not count."""
        if self.folder.is_marked(_FILLING):
            return self.folder.is_marked(_FILLED)
        return any(
            name.startswith(f"{SNAPSHOT_KEY[0]}=") for name in self.folder.names()
        )

    def open(self, load_initial_targets: Callable[[], DataFrame]) -> TargetTable:
        """Prepare for writing: seed a new table from ``load_initial_targets``, or recover from an interrupted run."""
        if not self.exists():
            write = Table.replace_partitions if self.folder.exists() else Table.append
            self.folder.mark(_FILLING)
            initial_df = load_initial_targets()
            write(self._table_for(initial_df), initial_df)
            self.folder.mark(_FILLED)
        if (staging_folder := self._rewrites.latest()) and not staging_folder.is_marked(
            _APPLIED
        ):
            self._apply(staging_folder)
        return self

    def read(self) -> DataFrame:
        """Read all targets."""
        return self._table().read_or_empty()

    def read_snapshots(self, scopes_df: DataFrame) -> DataFrame:
        """Read the snapshots identified by ``scopes_df``. If there are few, only their partitions are listed."""
        if (
            snapshot_keys := collect_distinct_if_small(scopes_df, SNAPSHOT_KEY)
        ) is not None:
            return self._table().read_partitions(snapshot_keys)
        return lookup(
            self.read(), _distinct_snapshot_keys(scopes_df), SNAPSHOT_KEY, "left_semi"
        )

    def replace(
        self,
        targets_df: DataFrame,
        scopes_df: DataFrame | None = None,
        on_empty: OnEmpty = "keep",
    ) -> None:
        """Overwrite every snapshot present in ``targets_df``.

        ``scopes_df`` identifies the snapshots covered by the run. Any of them with no new targets keeps its existing
        rows, or is truncated if ``on_empty`` is ``"clear"``.
        """
        if on_empty not in ON_EMPTY_CHOICES:
            raise ValueError(
                f"on_empty must be one of {ON_EMPTY_CHOICES}, got {on_empty!r}"
            )
        if on_empty == "clear" and scopes_df is None:
            raise ValueError("clearing empty audiences needs the scopes of the run")
        self._table_for(targets_df).replace_partitions(targets_df)
        if on_empty == "clear":
            self.clear(
                _distinct_snapshot_keys(scopes_df).join(
                    _distinct_snapshot_keys(targets_df), SNAPSHOT_KEY, "left_anti"
                )
            )

    def clear(self, scopes_df: DataFrame) -> None:
        """Truncate the snapshots identified by ``scopes_df``, skipping any that are already empty."""
        self._table().empty_partitions(
            self.read().join(
                _distinct_snapshot_keys(scopes_df), SNAPSHOT_KEY, "left_semi"
            )
        )

    def rewrite(self, targets_df: DataFrame) -> None:
        """Overwrite snapshots with rows derived from this same table.

        A failure between deleting an old partition and moving the new one into place would lose the only copy of the
        source data. The rows are therefore staged until the overwrite completes, and :meth:`open` replays them if needed.
        """
        with self._rewrites.publishing() as staging_folder:
            Table(staging_folder, self._table_for(targets_df).schema).append(targets_df)
        self._apply(staging_folder)
        self._rewrites.withdraw(staging_folder)

    def _apply(self, staging_folder: Folder) -> None:
        table = self._table()
        table.replace_partitions(Table(staging_folder, table.schema).read())
        staging_folder.mark(_APPLIED)

    def _payload(self) -> StructType:
        version = self._payloads.latest()
        return PAYLOAD_SCHEMA if version is None else load_schema(version)

    def _table(self) -> Table:
        column_types = {field.name: field.dataType for field in TARGETS_SCHEMA} | {
            "data": self._payload()
        }
        return Table(self.folder, struct(**column_types), SNAPSHOT_KEY)

    def _table_for(self, targets_df: DataFrame) -> Table:
        """Evolve the payload schema to include any new fields in ``targets_df``, then return the table."""
        payload_schema = self._payload()
        existing_fields = {field.name.lower(): field for field in payload_schema}
        new_fields = {}
        for field in targets_df.schema["data"].dataType:
            if (stored := existing_fields.get(field.name.lower())) is None:
                new_fields[field.name] = field.dataType
            elif stored.simpleString() != field.simpleString():
                raise ValueError(
                    f"payload field {field.simpleString()} is already stored as {stored.simpleString()}"
                )
        if new_fields:
            with self._payloads.publishing() as version:
                save_schema(version, struct(payload_schema, **new_fields))
        return self._table()


def _distinct_snapshot_keys(df: DataFrame) -> DataFrame:
    return df.select(*SNAPSHOT_KEY).distinct()
