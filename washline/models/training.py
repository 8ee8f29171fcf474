"""Shared utilities for model training, scoring, persistence and out-of-time evaluation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr

from washline.functions.columns import alias_expressions
from washline.session import run_concurrently, checkpoint_to_storage
from washline.sources.workspace import Workspace

LinearModel = GeneralizedLinearRegressionModel | LogisticRegressionModel

_L2_REG_PARAM = 2e-3
_PRIOR_WEIGHT = 1e-3
_AUC_BINS = 1000

# Round predictions to this many decimal places. Further digits depend on task completion order.
DECIMALS = 6


@dataclass(frozen=True)
class Features:
    """Named features for a linear model, defined as SQL expressions. Nulls are imputed as zero."""

    expressions: Mapping[str, str]

    def fit_logistic(
        self, train_df: DataFrame, label: str
    ) -> GeneralizedLinearRegressionModel:
        """Fit a logistic regression with the SQL predicate ``label`` as the target."""
        return self._fit(train_df, label, "binomial")

    def fit_standardised_logistic(
        self, train_df: DataFrame, label: str
    ) -> LogisticRegressionModel:
        """Like :meth:`fit_logistic`, but regularise all features equally to stabilise differences in predictions."""
        return LogisticRegression(
            weightCol="weight", regParam=_L2_REG_PARAM, tol=1e-5
        ).fit(self._points(train_df, label))

    def fit_linear(
        self, train_df: DataFrame, label: str
    ) -> GeneralizedLinearRegressionModel:
        """Fit a linear regression with the SQL expression ``label`` as the target."""
        return self._fit(train_df, label, "gaussian")

    def estimate(self, model: LinearModel) -> Column:
        """Return a fitted model's linear predictor as a native expression, so scoring is compiled with the query."""
        coefficient_pairs = zip(model.coefficients, self._values(), strict=True)
        terms = (
            f"{float(coefficient)!r}D * {feature_sql}"
            for coefficient, feature_sql in coefficient_pairs
        )
        return expr(" + ".join([f"{model.intercept!r}D", *terms]))

    def probability(self, model: LinearModel) -> Column:
        """Return a logistic model's predicted probability."""
        return F.round(1 / (1 + exp(-self.estimate(model))), DECIMALS)

    def _fit(
        self, train_df: DataFrame, label: str, family: str
    ) -> GeneralizedLinearRegressionModel:
        # With so few features, IRLS converges in about five iterations, versus forty for gradient methods.
        regression = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_L2_REG_PARAM, tol=1e-3
        )
        return regression.fit(checkpoint_to_storage(self._points(train_df, label)))

    def _values(self) -> list[str]:
        return [f"coalesce(double({sql}), 0D)" for sql in self.expressions.values()]

    def _points(self, train_df: DataFrame, label: str) -> DataFrame:
        features_df = train_df.select(
            *alias_expressions(
                x=f"array({', '.join(self._values())})",
                label=f"double({label})",
                weight="1D",
            )
        )
        # Add a weak prior of two low-weight rows, labeled 0 and 1, so the fit is defined on an empty training set.
        prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
            f"array_repeat(0D, {len(self.expressions)})",
            "double(id)",
            f"{_PRIOR_WEIGHT}D",
        )
        return features_df.union(prior_df).select(
            array_to_vector(col("x")).alias("features"), "label", "weight"
        )


def evaluate_classifier(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row of metrics evaluating ``probability`` against ``label``.

    ``brier`` is the mean squared error, and ``constant_brier`` is the baseline from always predicting the base rate.
    ``auc`` is the area under the ROC curve, computed over a fixed number of probability bins to avoid a global sort.
    """
    bins = predictions.groupBy(
        *alias_expressions(bin=f"floor(probability * {_AUC_BINS})")
    ).agg(
        *alias_expressions(
            positives=f"count_if({label})",
            negatives=f"count_if(NOT {label})",
            squared_error=f"sum(pow(probability - int({label}), 2))",
        )
    )
    concordant_pairs_sql = """
        aggregate(sort_array(collect_list(struct(bin, positives, negatives))), struct(0D AS below, 0D AS pairs),
            (sums, next) -> struct(sums.below + next.negatives AS below,
                                   sums.pairs + next.positives * (sums.below + next.negatives / 2) AS pairs)).pairs
    """
    totals = bins.agg(
        *alias_expressions(
            yes="sum(positives)",
            no="sum(negatives)",
            squared_error="sum(squared_error)",
            pairs=concordant_pairs_sql,
        )
    )
    return totals.selectExpr(
        "coalesce(yes + no, 0) AS n_rows",
        "yes / (yes + no) AS base_rate",
        "squared_error / (yes + no) AS brier",
        "base_rate * (1 - base_rate) AS constant_brier",
        "try_divide(pairs, double(yes) * no) AS auc",
    )


def save_models(
    workspace: Workspace, job_name: str, report: DataFrame, **models: MLWritable
) -> None:
    """Save each model as the latest version of ``models/<name>``, and the report as ``model_reports/<job_name>``."""

    def save_model(name: str) -> None:
        with workspace.versions(f"models/{name}").publishing() as version:
            models[name].save(version.path)

    save_report = partial(workspace.save, f"model_reports/{job_name}", report)
    run_concurrently(
        workspace.spark, save_report, *(partial(save_model, name) for name in models)
    )


def model_exists(workspace: Workspace, name: str) -> bool:
    """Return whether the workspace contains a complete version of the model."""
    return workspace.versions(f"models/{name}").latest() is not None


def model_path(workspace: Workspace, name: str) -> str:
    """Return the path of the model's latest saved version, to pass to the model class's ``load`` method."""
    version = workspace.versions(f"models/{name}").latest()
    if version is None:
        raise FileNotFoundError(
            f"no model {name!r} has been saved in {workspace.folder.path}"
        )
    return version.path
