"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns. Quality filtering runs first so that low-quality documents are never compared or
chosen to represent a duplicate cluster, and secrets are redacted before words are counted for source mixing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from washline.llm.jobs import MIXTURE, read_table, get_vocabulary_path
from washline.llm.mixing import mix_sources
from washline.llm.near_dedup import drop_near_duplicates
from washline.llm.packing import pack_documents
from washline.llm.quality import drop_low_quality
from washline.llm.secret_scan import redact_secrets
from washline.session import stored
from washline.sources.folders import Folder, VersionedOutput


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every document."""
    return _unpack_rows(redact_secrets(_pack_rows(docs)))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. An upsampled document yields multiple rows with the same ID."""
    return _unpack_rows(mix_sources(_pack_rows(docs), MIXTURE))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per segment with its token IDs."""
    return pack_documents(docs, get_vocabulary_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next to read.

    If ``out_dir`` is set, outputs are saved there and an interrupted run resumes after its last completed stage.
    Otherwise, they are stored in the shared directory until the application exits.
    """
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        if out_dir is None:
            docs = stored(stage(spark, docs, sf_dir))
            continue
        output = VersionedOutput(Folder(spark, out_dir) / name)
        if output.latest() is None:
            with output.publishing() as version:
                stage(spark, docs, sf_dir).write.parquet(version.path)
        docs = spark.read.parquet(output.latest().path)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that an operator's output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "source", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    """Restore the nested columns with the updated text, recomputing ``n_chars`` if present."""
    docs = packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
