"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from washline.llm.frames import expand_struct
from washline.session import configure, create_scratch_folder

Columns = Mapping[str, Sequence]

# Target bytes of text per NumPy call. Intermediate arrays are tens of times larger and should fit in the CPU cache.
SLICE_BYTES = 1 << 19

_ARCHIVE = "washline-modules.zip"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the size of the Arrow batches sent to Python workers."""
    configure(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    package_dir = Path(__file__).parent.parent
    sc = spark.sparkContext
    if package_dir.is_dir() and not any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = create_scratch_folder(spark) / _ARCHIVE
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_path.uri)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text_col: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` using an Arrow UDF, without a shuffle.

    ``func`` receives a list of UTF-8 encoded texts and one list per column in ``extra_cols``. It must return one value
    per text for each output column.
    """
    configure_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(columns[0]).to_numpy())
        results = (
            func(*(column[row_slice].to_pylist() for column in columns))
            for row_slice in slices
        )
        structs = [
            _to_record_batch(result, arrow_schema).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so a downstream filter on one of its fields does not make Spark evaluate it twice.
    return expand_struct(
        df,
        arrow_udf(compute, spark_schema).asNondeterministic()(
            text_col.cast("binary"), *extra_cols
        ),
    )


def map_partitions(
    df: DataFrame, func: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches, producing any number of output rows."""
    configure_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of ``df``, with ``text`` cast to UTF-8 bytes, producing any number of output rows."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                func(batch[row_slice])
                for row_slice in slice_by_size(
                    pc.binary_length(batch["text"]).to_numpy()
                )
            )

    return map_partitions(
        df.withColumn("text", col("text").cast("binary")), process_partition, schema
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    at_once: int,
) -> DataFrame:
    """Repartition by the numeric ``key_col`` and apply ``func`` to complete groups, about ``at_once`` rows per batch.

    Intended for millions of small groups, which ``applyInArrow`` would send one at a time. The caller is responsible
    for bounding the group size.
    """

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            offset = 0
            for group_start in find_run_boundaries(buffer[key_col].to_numpy())[
                1:-1
            ].tolist():
                if group_start - offset >= at_once:
                    yield func(buffer[offset:group_start])
                    offset = group_start
            buffer = buffer[offset:]
        if buffer is not None and buffer.num_rows:
            yield func(buffer)

    return map_partitions(
        df.repartition(key_col).sortWithinPartitions(key_col), process_partition, schema
    )


def slice_by_size(sizes: Sequence[int], target_size: int = SLICE_BYTES) -> list[slice]:
    """Group consecutive items into slices whose sizes sum to about ``target_size``. Items are never split."""
    weights = np.asarray(sizes, np.int64) + 1
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_boundaries((np.cumsum(weights) - weights) // target_size).tolist()
        )
    ]


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, arrow_schema)
