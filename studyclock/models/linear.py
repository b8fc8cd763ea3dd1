"""L2-regularised linear and logistic regression on categorical features, using MLlib.

Features are hashed, so null values and values unseen in training contribute nothing. Rows with
identical features are aggregated into one weighted row, so the cost of a solver iteration scales
with the number of feature combinations rather than the number of studies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.session import checkpoint, new_scratch_path

HASH_BUCKETS = 2**16

# Each penalty is equivalent to a fixed number of rows, so it only shrinks rare categories.
CLASSIFIER_PENALTY = 4.0
REGRESSION_PENALTY = 6.0

_SOLVER = {"weightCol": "weight", "standardization": False, "maxIter": 60, "tol": 1e-5}


def predict_probability(
    train_df: DataFrame, score_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a classifier on `train_df` and add the `probability` that `label` is 1 to `score_df`."""
    weighted_df = train_df.groupBy(*features, F.col(label).alias("label")).agg(
        _count_as_weight()
    )
    weighted_df, total_weight, fallback = _prepare_training_data(
        weighted_df, without_examples=0.5
    )
    if fallback is not None:
        return score_df.withColumn("probability", F.lit(fallback))
    estimator = LogisticRegression(
        regParam=CLASSIFIER_PENALTY / total_weight, **_SOLVER
    )
    hasher = _build_feature_hasher(features)
    model = _strip_training_summary(
        score_df.sparkSession, estimator.fit(hasher.transform(weighted_df))
    )
    predictions_df = model.transform(hasher.transform(score_df))
    return predictions_df.select(
        *score_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def predict_value(
    train_df: DataFrame, score_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a regression on `train_df` and add the `prediction` of numeric `label` to `score_df`."""
    weighted_df = train_df.groupBy(*features).agg(
        F.avg(label).alias("label"), _count_as_weight()
    )
    weighted_df, total_weight, fallback = _prepare_training_data(
        weighted_df, without_examples=0.0
    )
    if fallback is not None:
        return score_df.withColumn("prediction", F.lit(fallback))
    estimator = LinearRegression(
        regParam=REGRESSION_PENALTY / total_weight, solver="l-bfgs", **_SOLVER
    )
    predictions_df = (
        Pipeline(stages=[_build_feature_hasher(features), estimator])
        .fit(weighted_df)
        .transform(score_df)
    )
    return predictions_df.select(*score_df.columns, "prediction")


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload `model` to drop its training summary.

    Scoring serialises the model to the executors. The summary references the session, which is no
    longer serialisable once any of its queries has used an `Observation`.
    """
    path = new_scratch_path(spark, "classifier")
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)


def _count_as_weight() -> Column:
    return F.count("*").alias("weight")


def _prepare_training_data(
    weighted_df: DataFrame, without_examples: float
) -> tuple[DataFrame, int, float | None]:
    """Return the checkpointed training data, its total weight and a fallback prediction.

    The checkpoint protects against executor loss. The fallback is `without_examples` if the data is
    empty, the label if it is constant, and None if a model can be fitted.
    """
    weighted_df = checkpoint(weighted_df)
    total_weight, min_label, max_label = weighted_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if not total_weight:
        return weighted_df, 0, without_examples
    return (
        weighted_df,
        total_weight,
        float(min_label) if min_label == max_label else None,
    )


def _build_feature_hasher(features: Sequence[str]) -> FeatureHasher:
    feature_cols = list(features)
    return FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        numFeatures=HASH_BUCKETS,
        outputCol="features",
    )
