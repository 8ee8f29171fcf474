"""Deduplicate events from a feed with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``event_id``. The state store retains the IDs indefinitely.

    Spark shuffles a stream before dropping duplicates, so a heavily redelivered event would overload a single task.
    To avoid this skew, a first pass salts the key with the input partition ID, leaving one row per event and partition.
    """
    salted_df = events_df.withColumn("_lane", spark_partition_id()).dropDuplicates(
        ["event_id", "_lane"]
    )
    return salted_df.drop("_lane").dropDuplicates(["event_id"])
