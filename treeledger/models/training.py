"""Shared helpers for training, scoring and saving MLlib models."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, lit

from treeledger.sources.folders import write_bytes

log = logging.getLogger(__name__)

_PRIOR_WEIGHT = 1e-6


def with_prior_examples(
    examples: DataFrame, num_features: int, labels: Sequence[float]
) -> DataFrame:
    """Convert `(features, label)` rows to weighted MLlib input that is never empty and covers all of `labels`.

    Adds one synthetic row per label, with all-zero features and negligible weight, so training works on a cold start.
    """
    zero_features = array_repeat(lit(0.0), num_features).alias("features")
    prior = examples.sparkSession.range(0, 1, 1, 1).select(
        zero_features, explode(lit(list(labels))).alias("label")
    )
    weighted = examples.withColumn("weight", lit(1.0)).unionByName(
        prior.withColumn("weight", lit(_PRIOR_WEIGHT))
    )
    return weighted.withColumn("features", array_to_vector(col("features")))


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Column
) -> Column:
    """Return the intercept plus the weighted sum of features as a column expression, without ML vectors or a UDF."""
    return sum(
        (features[i] * float(weight) for i, weight in enumerate(model.coefficients)),
        lit(model.intercept),
    )


def save_model(
    spark: SparkSession,
    model: MLWritable,
    metrics: Mapping[str, float | None],
    folder: str,
) -> None:
    """Save a model to `<folder>/model` for MLlib's `load`, and its held-out metrics to `<folder>/quality.json`."""
    log.info("Held-out quality of %s: %s", folder, dict(metrics))
    model.save(f"{folder}/model")
    write_bytes(spark, f"{folder}/quality.json", json.dumps(metrics).encode())
