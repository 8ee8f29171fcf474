"""An append-only table of numbered batches, each committed atomically."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from washline.schemas import LONG, struct
from washline.sources.folders import Folder
from washline.sources.tables import Table

# Batch ID reserved for seeding a table before its stream starts.
INITIAL_BATCH = -1


class BatchLog:
    """Stores ``table`` partitioned by ``batch``. Batch IDs are contiguous, so lookups need no directory listing.

    Commits are tracked separately in ``_commits``, so batch data can be expired once it is no longer needed.
    """

    def __init__(self, table: Table) -> None:
        self._commits = table.folder / "_commits"
        partition_by = ["batch", *table.partition_by]
        self._table = replace(
            table,
            schema=struct(table.schema, batch=LONG),
            partition_by=partition_by,
            gather=bool(table.partition_by),
        )

    def write(
        self,
        df: DataFrame,
        batch_id: int,
        get_metadata: Callable[[], Any] | None = None,
    ) -> None:
        """Write and commit a batch, unless it is already committed.

        If given, ``get_metadata`` is called after the data is written and its result is stored with the commit.
        """
        if not self.has(batch_id):
            # Overwriting costs an extra move per partition, so use it only to retry a partially written batch.
            write = (
                self._table.replace_partitions
                if self.folder_of(batch_id).exists()
                else self._table.append
            )
            write(df.withColumn("batch", lit(batch_id)))
            # Create the directory even for an empty batch, so readers can skip existence checks.
            self.folder_of(batch_id).make()
            if get_metadata:
                (self._commits / f"{batch_id}.json").write_bytes(
                    json.dumps(get_metadata()).encode()
                )
            self._commits.mark(str(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches that have not expired."""
        last_id = self.last()
        return self.read_folders(
            self.folder_of(batch_id)
            for batch_id in self._table.folder.numbered("batch=")
            if batch_id <= last_id
        )

    def read_batches(self, first_id: int, last_id: int) -> DataFrame:
        """Read batches ``first_id`` through ``last_id``, inclusive, without listing other partitions."""
        return self.read_folders(map(self.folder_of, range(first_id, last_id + 1)))

    def read_folders(self, folders: Iterable[Folder]) -> DataFrame:
        return self._table.read_folders(list(folders))

    def has(self, batch_id: int) -> bool:
        return self._commits.is_marked(str(batch_id))

    def note(self, batch_id: int) -> Any:
        """Return a batch's commit metadata, or ``None`` if the batch is not committed."""
        return (
            json.loads((self._commits / f"{batch_id}.json").read_bytes())
            if self.has(batch_id)
            else None
        )

    def last(self) -> int:
        """Find the last committed batch ID by exponential search. Return ``INITIAL_BATCH`` if there is none."""
        last_id, step = INITIAL_BATCH, 1
        while self.has(last_id + step):
            last_id, step = last_id + step, 2 * step
        while step := step // 2:
            last_id += step if self.has(last_id + step) else 0
        return last_id

    def folder_of(self, batch_id: int) -> Folder:
        return self._table.folder / f"batch={batch_id}"
