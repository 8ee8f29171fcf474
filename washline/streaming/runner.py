"""Start a job's streaming queries and await their termination."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from washline.session import changed_settings
from washline.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        every: Processing-time trigger interval, such as ``"1 minute"``. If set, the query keeps polling for new files;
            otherwise it processes the available input and stops.
        files_per_batch: Maximum number of input files per micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def clock(self, as_of: datetime) -> Callable[[], datetime]:
        """Return a clock for micro-batch run timestamps: ``as_of``, plus the elapsed time if ``every`` is set."""
        start_time = time.monotonic()
        return lambda: as_of + timedelta(
            seconds=time.monotonic() - start_time if self.every else 0
        )


AVAILABLE_NOW = TriggerConfig()


def foreach_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a sink that materializes each micro-batch once, so ``process_batch`` can read it repeatedly or skip it.

    Spark disables AQE for stateful streams. It is re-enabled for ``process_batch`` to split skewed keys and partitions.
    """

    def persist_and_process(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().write.format("noop").mode("append").save()
            with changed_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(persist_and_process)


def run_streams(
    workspace: Workspace, pace: TriggerConfig, **writers: DataStreamWriter
) -> None:
    """Start each writer from its named checkpoint and wait for all queries to finish. If one fails, stop them all."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpoint = workspace.folder / f"checkpoints/{name}"
            log.info("starting stream %s from %s", name, checkpoint.path)
            active_queries.append(
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
