"""Shared ML utilities: the train/test cutoff, model fitting and evaluation reports."""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.sources.tables import Table

logger = logging.getLogger(__name__)

# Models are trained on data before this date and evaluated on data on or after it.
DEFAULT_CUTOFF = "2024-02-05"
# Enough L2 regularization to keep the fit well-defined with collinear features.
RIDGE_PENALTY = 1e-4
# K-means converges once no centroid moves further than this. Inputs have roughly unit norm.
CENTRE_TOLERANCE = 5e-3

INTERCEPT = "intercept"

Features = Mapping[str, Column]


def _prepare_training_data(
    examples: DataFrame, features: Features, label: Column
) -> DataFrame:
    """Convert examples to MLlib format, with `copies` as the sample weight (1 if absent)."""
    vector = array_to_vector(
        F.array(*[value.cast("double") for value in features.values()])
    )
    weight = F.col("copies") if "copies" in examples.columns else F.lit(1)
    return examples.select(vector, label.cast("double"), weight).toDF(
        "features", "label", "copies"
    )


def _extract_weights(model, features: Features) -> dict[str, float]:
    values = map(float, [model.intercept, *model.coefficients.toArray()])
    weights = dict(zip([INTERCEPT, *features], values, strict=True))
    logger.info("fitted weights %s", weights)
    return weights


def _weighted_sum(weights: Mapping[str, float], features: Features) -> Column:
    return sum(
        (features[name] * weights[name] for name in features), F.lit(weights[INTERCEPT])
    )


def _get_label_range(
    examples: DataFrame, label: Column
) -> tuple[float | None, float | None]:
    return tuple(
        examples.agg(F.min(label.cast("double")), F.max(label.cast("double"))).first()
    )


def fit_linear(
    examples: DataFrame, features: Features, label: Column, fallback: Column
) -> Column:
    """Fit a linear regression and return its prediction column, or `fallback` without examples."""
    min_label, max_label = _get_label_range(examples, label)
    if min_label == max_label:
        return fallback if min_label is None else F.lit(min_label)
    estimator = LinearRegression(weightCol="copies", regParam=RIDGE_PENALTY)
    model = estimator.fit(_prepare_training_data(examples, features, label))
    return _weighted_sum(_extract_weights(model, features), features)


def fit_logistic_weights(
    examples: DataFrame, features: Features, label: Column, non_negative: bool = False
) -> dict[str, float] | None:
    """Fit a logistic regression and return its `INTERCEPT` and feature weights.

    Return None unless the boolean `label` contains both classes.
    """
    min_label, max_label = _get_label_range(examples, label)
    if min_label == max_label:
        return None
    estimator = LogisticRegression(weightCol="copies", regParam=RIDGE_PENALTY, tol=1e-4)
    if non_negative:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), [0] * len(features))
        )
    return _extract_weights(
        estimator.fit(_prepare_training_data(examples, features, label)), features
    )


def fit_logistic(
    examples: DataFrame, features: Features, label: Column, fallback: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability column.

    Return `fallback` unless the boolean `label` contains both classes.
    """
    weights = fit_logistic_weights(examples, features, label)
    return 1 / (1 + F.exp(-_weighted_sum(weights, features))) if weights else fallback


def with_cluster(
    df: DataFrame, input_col: str, output_col: str, k: int, seed: int = 1
) -> DataFrame:
    """Run k-means on the array column `input_col` and add 1-based cluster ids as `output_col`."""
    if df.isEmpty():
        return df.withColumn(output_col, F.lit(1))
    points = df.withColumn("features", array_to_vector(F.col(input_col)))
    # The block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(k=k, seed=seed, maxIter=100, tol=CENTRE_TOLERANCE, solver="row")
    model = estimator.fit(points)
    return model.transform(points).select(
        *df.columns, (F.col("prediction") + 1).alias(output_col)
    )


def report_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of holdout evaluation metrics under `output_dir`."""
    return Table(spark, f"{output_dir}/report", "figure string, value double")


def write_report(metrics: DataFrame, output_dir: str) -> None:
    """Unpivot a single row of metrics, write it to the report table and log it."""
    table = report_table(metrics.sparkSession, output_dir)
    table.replace(metrics.unpivot([], metrics.columns, "figure", "value"))
    logger.info("held-out figures in %s: %s", table.path, dict(table.read().collect()))
