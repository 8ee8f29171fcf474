"""The persisted message history: an append-only log partitioned by business and campaign."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from washline.schemas import CAMPAIGN, HISTORY_SCHEMA, LONG, struct
from washline.sources.batches import INITIAL_BATCH, BatchLog
from washline.sources.folders import Folder, VersionedOutput
from washline.sources.tables import DataLossError, Table

# A compacted row represents n_copies logged rows. In uncompacted rows the column is null and is treated as 1.
STORED_HISTORY_SCHEMA = struct(HISTORY_SCHEMA, n_copies=LONG)
EVENT_HISTORY_SCHEMA = struct(struct(event_id=LONG), HISTORY_SCHEMA)

STREAMS = ("streamed", "streamed_once", "streamed_rekeyed")

# The last committed batch ID of each stream and of the backfill log.
StreamOffsets = Mapping[str, int]


class HistoryTable:
    """A log that combines a base table, written by batch jobs, with the micro-batches appended since by streams.

    Until the first batch write, ``read_initial_rows`` supplies the base table. Business and campaign are taken verbatim
    from event paths, so all underlying tables accept partition values that are not valid directory names.
    """

    def __init__(
        self, folder: Folder, read_initial_rows: Callable[[], DataFrame]
    ) -> None:
        self.folder = folder
        self.streams = {
            name: BatchLog(
                Table(folder / name, EVENT_HISTORY_SCHEMA, CAMPAIGN, any_keys=True)
            )
            for name in STREAMS
        }
        self._backfills = BatchLog(Table(folder / "backfills", EVENT_HISTORY_SCHEMA))
        self._first_rows = read_initial_rows
        self._versions = VersionedOutput(folder / "stored")

    def open(self) -> Table:
        """Return the base table, seeding it with the initial rows on first use."""
        if self._versions.latest() is None:
            with self._versions.publishing() as version:
                Table(version, HISTORY_SCHEMA, CAMPAIGN, any_keys=True).append(
                    self._first_rows()
                )
        return Table(self._versions.latest(), HISTORY_SCHEMA, CAMPAIGN, any_keys=True)

    def read(self) -> DataFrame:
        """Read the union of the base table and the uncompacted streaming batches."""
        return self._logged(self.position()).select(*HISTORY_SCHEMA.names)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows with an ``event_id`` to the base table.

        Returns the rows as read back from storage, so ``df`` can safely be derived from the base table.
        """
        batch_id = self._backfills.last() + 1
        self._backfills.write(df, batch_id)
        backfill_df = self._backfills.read_batches(batch_id, batch_id).drop("batch")
        self.open().append(backfill_df)
        return backfill_df

    def position(self) -> StreamOffsets:
        return {name: log.last() for name, log in self._additions().items()}

    def added_since(self, offsets: StreamOffsets) -> DataFrame:
        """Incrementally read the rows added by any writer after ``offsets``.

        Falls back to the full history if any of those batches have been compacted, since they may have expired.
        """
        if any(
            compacted_id > offsets[name]
            for name, compacted_id in self._absorbed(self._versions.latest()).items()
        ):
            return self.read()
        dfs = (
            log.read_batches(offsets[name] + 1, log.last())
            for name, log in self._additions().items()
        )
        return reduce(DataFrame.unionByName, dfs).select(*HISTORY_SCHEMA.names)

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write a new version of the base table by applying ``merge`` to the current one and all committed batches.

        The version is published only if its ``n_copies``, read back from storage, sum to the input row count. Readers
        then skip the compacted batches without listing them. Streams can keep running during compaction.
        """
        offsets = self.position()
        history_df = self._logged(offsets)
        expected_count = _count_logged_rows(history_df)
        with self._versions.publishing() as version:
            table = Table(
                version,
                STORED_HISTORY_SCHEMA,
                CAMPAIGN,
                sort_by=["sent_at"],
                any_keys=True,
            )
            table.append(merge(history_df))
            compacted_df = table.read()
            if (actual_count := _count_logged_rows(compacted_df)) != expected_count:
                raise DataLossError(
                    f"{version.path} accounts for {actual_count} history rows instead of {expected_count}"
                )
            for name in self.streams:
                version.mark(f"{_offset_marker_prefix(name)}{offsets[name]}")
        return compacted_df

    def _additions(self) -> dict[str, BatchLog]:
        return {**self.streams, "backfills": self._backfills}

    def _absorbed(self, version: Folder | None) -> StreamOffsets:
        return {
            name: max(
                version.numbered(_offset_marker_prefix(name)) if version else [],
                default=INITIAL_BATCH,
            )
            for name in STREAMS
        }

    def _logged(self, end_offsets: StreamOffsets) -> DataFrame:
        version = self._versions.latest()
        if version is None:
            df = self._first_rows().selectExpr(*HISTORY_SCHEMA.names, "1L AS n_copies")
        else:
            df = (
                Table(version, STORED_HISTORY_SCHEMA, CAMPAIGN, any_keys=True)
                .read()
                .fillna(1, ["n_copies"])
            )
        for name, compacted_id in self._absorbed(version).items():
            if end_offsets[name] > compacted_id:
                uncompacted_df = self.streams[name].read_batches(
                    compacted_id + 1, end_offsets[name]
                )
                df = df.unionByName(
                    uncompacted_df.selectExpr(*HISTORY_SCHEMA.names, "1L AS n_copies")
                )
        return df


def _offset_marker_prefix(stream: str) -> str:
    return f"_HOLDS_{stream.upper()}_THROUGH_"


def _count_logged_rows(df: DataFrame) -> int:
    return df.selectExpr("coalesce(sum(n_copies), 0)").first()[0]
