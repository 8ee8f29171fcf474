"""Spark session configuration and shared checkpoint storage, which lets jobs recover from executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from washline.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small result can span hundreds of output partitions; limit coalescing so the write uses all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Late events are always accepted, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Allow a stream to restart if it was killed while writing its first checkpoint file.
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false",
}

SINGLE_MACHINE_DEFAULTS = {
    # Local mode uses one shuffle partition per core, so even mild skew leaves the other cores idle.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Listing partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch can overflow the default codegen cache, forcing every class to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("washline").config(
        map={**LAUNCH_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a session without overriding explicitly set values."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        defaults = {
            **SQL_DEFAULTS,
            **SINGLE_MACHINE_DEFAULTS,
            SHUFFLE_PARTITIONS: str(cores),
        }
    else:
        defaults = {**SQL_DEFAULTS, SHUFFLE_PARTITIONS: str(max(200, 3 * cores))}
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory shared by all executors, taken from ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (spark.conf.get(CHECKPOINT_DIR, None) or "").rstrip("/")
    if checkpoint_dir:
        # Other code in the session may have set a checkpoint directory that is not shared.
        if f"{urlsplit(checkpoint_dir).path}/" not in (sc.getCheckpointDir() or ""):
            sc.setCheckpointDir(checkpoint_dir)
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            Folder(spark, Path(tempfile.gettempdir()).as_uri())
            .temporary("washline")
            .path
        )
    return sc.getCheckpointDir()


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so downstream steps can reuse it without recomputation."""
    shared_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint_to_storage`, but as Parquet for smaller files and column pruning.

    Upstream shuffle files are released as soon as the write completes. The Parquet files are deleted when the
    application exits.
    """
    spark = df.sparkSession
    output_dir = create_scratch_folder(spark) / "rows"
    with changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(output_dir.path, compression="zstd")
    return spark.read.schema(df.schema).parquet(output_dir.path)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a directory on shared storage that is deleted when the application exits."""
    return Folder(spark, shared_checkpoint_dir(spark)).temporary("scratch")


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
