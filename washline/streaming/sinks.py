"""Tables for micro-batch writes and lookups, whose cost scales with batch size rather than table age."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from washline.functions.columns import alias_expressions
from washline.operators.skew import lookup
from washline.schemas import BOOLEAN, LONG, struct
from washline.session import shuffle_partitions
from washline.sources.batches import BatchLog
from washline.sources.folders import Folder
from washline.sources.tables import Table

COMPACTION_INTERVAL = 16


class PartitionedLog:
    """A log stored as ``batch=N/part=P``, where ``part`` is a bounded integer partition key, such as a bucket or month.

    Each batch writes a manifest mapping partitions to the batches that contain them, so readers can prune partitions.
    A partition is compacted into one folder once it spans ``fold_every`` folders. Folders not referenced by the latest
    manifest can be expired.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        part: Column,
        sort_by: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.batches = BatchLog(
            Table(folder, struct(schema, part=LONG), ["part"], sort_by)
        )
        self._columns = schema.names
        self._part = part
        self._fold_every = fold_every

    def write(
        self,
        df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append a batch. On compaction, ``merge`` is applied to the union of its rows and the compacted partitions."""
        manifest = self._holders(batch_id)
        to_compact = {
            part: manifest.pop(part)
            for part in list(manifest)
            if len(manifest[part]) >= self._fold_every
        }
        df = df.select(*self._columns)
        if to_compact:
            df = merge(df.unionByName(self._read(to_compact)))

        def build_manifest() -> dict[int, list[int]]:
            written_partitions = self.batches.folder_of(batch_id).numbered("part=")
            return manifest | {
                part: [*manifest.get(part, []), batch_id] for part in written_partitions
            }

        self.batches.write(df.withColumn("part", self._part), batch_id, build_manifest)

    def read(
        self,
        before: int | None = None,
        near: DataFrame | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the log, optionally limited to batch IDs below ``before`` and to the partitions ``near`` maps to.

        ``merge`` is applied if any selected partition spans multiple batches.
        """
        manifest = self._holders(before)
        if manifest and near is not None:
            manifest = {
                part: manifest[part]
                for part in self._parts_of(near)
                if part in manifest
            }
        df = self._read(manifest)
        return (
            merge(df)
            if any(len(batch_ids) > 1 for batch_ids in manifest.values())
            else df
        )

    def _parts_of(self, df: DataFrame) -> Iterable[int]:
        return (part for (part,) in df.select(self._part).distinct().collect())

    def _holders(self, before: int | None) -> dict[int, list[int]]:
        manifest = (
            self.batches.note(self.batches.last() if before is None else before - 1)
            or {}
        )
        return {int(part): batch_ids for part, batch_ids in manifest.items()}

    def _read(self, manifest: Mapping[int, list[int]]) -> DataFrame:
        folders = (
            self.batches.folder_of(batch_id) / f"part={part}"
            for part in manifest
            for batch_id in manifest[part]
        )
        return self.batches.read_folders(folders).select(*self._columns)


class UpsertTable:
    """A merge-on-read table: each micro-batch writes only changed rows, and reads return the latest row per key.

    Rows are ordered by the ``newest_by`` columns, if given, and then by batch ID. A row with ``deleted`` set is a
    tombstone for its key. Rows are hash-bucketed on ``bucket_by``, which defaults to all key columns. As with Spark's
    state store, the bucket count is fixed to the number of shuffle partitions when the table is first created.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        data_schema = StructType([field for field in schema if field.name != "deleted"])
        bucket = pmod(F.hash(*(bucket_by or keys)), lit(_get_bucket_count(folder)))
        self.log = PartitionedLog(
            folder,
            struct(data_schema, deleted=BOOLEAN, written_in=LONG),
            bucket,
            keys,
            fold_every,
        )
        self._columns = data_schema.names
        self._keys = keys
        self._newest_by = newest_by

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of upserts and deletes. Expects one row per key unless ``newest_by`` orders the duplicates."""
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", lit(False))
        changes_df = changes_df.selectExpr(
            *self._columns, "deleted", f"{batch_id}L AS written_in"
        )
        # When ordering by batch ID alone, late rows cannot restore a deleted key, so old tombstones can be dropped.
        retention_filter = (
            "true" if self._newest_by else f"NOT deleted OR written_in = {batch_id}"
        )
        deduplicated_df = self._newest(changes_df) if self._newest_by else changes_df
        self.log.write(
            deduplicated_df,
            batch_id,
            lambda df: self._newest(df).filter(retention_filter),
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those prior to batch ``before``, optionally matching ``only`` on ``bucket_by``."""
        df = self.log.read(before, only, self._newest)
        if only is not None:
            # The join keys are grouping keys, so Spark pushes this semi join below the latest-row aggregation.
            df = lookup(df, only.distinct(), only.columns, "left_semi")
        return df.filter("NOT deleted").selectExpr(*self._columns)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        batch_df = self.log.batches.read_batches(batch_id, batch_id)
        return batch_df.filter(f"written_in = {batch_id} AND NOT deleted").selectExpr(
            *self._columns
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = ", ".join(name for name in df.columns if name not in self._keys)
        order_cols = ", ".join([*self._newest_by, "written_in"])
        latest_df = df.groupBy(*self._keys).agg(
            *alias_expressions(
                newest=f"max_by(struct({value_cols}), struct({order_cols}))"
            )
        )
        return latest_df.selectExpr(*self._keys, "newest.*")


def _get_bucket_count(table_folder: Folder) -> int:
    layout_folder = table_folder / "_layout"
    if not layout_folder.numbered("buckets-"):
        layout_folder.mark(f"buckets-{shuffle_partitions(table_folder.spark)}")
    return layout_folder.numbered("buckets-")[0]
