"""Cluster buyers by recency, frequency and monetary value (RFM) to find audiences for new campaigns."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import alias_expressions
from washline.models.training import save_models
from washline.operators.purchases import lifetime_totals
from washline.session import checkpoint_to_storage
from washline.sources.inputs import InputSource
from washline.sources.workspace import Workspace

NUM_SEGMENTS = 5

_RFM_FEATURES_SQL = (
    "array(log1p(recency_days), log1p(purchase_count), log1p(greatest(total_spent, 0)))"
)


def fit_segments(
    buyers: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> PipelineModel:
    """Standardise the logarithms of recency, frequency and spend over all businesses, and find k-means centres."""
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    features_df = _with_feature_vector(buyers).select("point")
    if buyers.selectExpr(
        f"min({_RFM_FEATURES_SQL}) != max({_RFM_FEATURES_SQL})"
    ).first()[0]:
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment"
        )
        return Pipeline(stages=[scaler, k_means]).fit(features_df)
    # With at most one distinct feature vector there is a single cluster, which only BisectingKMeans supports.
    if buyers.isEmpty():
        features_df = buyers.sparkSession.range(1).select(
            array_to_vector(expr("array(0D, 0D, 0D)")).alias("point")
        )
    return Pipeline(
        stages=[scaler, BisectingKMeans(k=num_segments, predictionCol="segment")]
    ).fit(features_df)


def assign_segments(model: PipelineModel, buyers: DataFrame) -> DataFrame:
    """Assign each buyer to the ``segment`` with the nearest centroid."""
    return model.transform(_with_feature_vector(buyers)).select(
        *buyers.columns, "segment"
    )


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size and average recency, frequency and spend."""
    return segmented_df.groupBy("segment").agg(
        *alias_expressions(
            n_buyers="count(*)",
            mean_recency_days="avg(recency_days)",
            mean_purchase_count="avg(purchase_count)",
            mean_total_spent="avg(total_spent)",
        )
    )


def buyer_segments_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Cluster all buyers into five segments with k-means.

    Saves the ``segments`` model and a report of each segment's size and averages, which can reveal audiences that
    no campaign targets yet. Returns every buyer with their ``segment``.
    """
    workspace = Workspace.at(spark, data, out_dir)
    buyers = checkpoint_to_storage(lifetime_totals(workspace.inputs.sales(), as_of))
    model = fit_segments(buyers)
    segmented_df = assign_segments(model, buyers)
    save_models(
        workspace, "buyer_segments", segment_profiles(segmented_df), segments=model
    )
    return segmented_df


def _with_feature_vector(buyers: DataFrame) -> DataFrame:
    return buyers.withColumn("point", array_to_vector(expr(_RFM_FEATURES_SQL)))
