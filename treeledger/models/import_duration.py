"""Predict import duration, to schedule scans and detect slow runs."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit

from treeledger.functions.events import COUNT_COLUMNS
from treeledger.functions.times import seconds_between
from treeledger.models.training import linear_score, with_prior_examples
from treeledger.operators.ledger import completed


def get_import_durations(imports: DataFrame) -> DataFrame:
    """Return completed imports with their `COUNT_COLUMNS` and duration in `seconds`."""
    duration = seconds_between("started_at", "finished_at").alias("seconds")
    return completed(imports).select("import_id", *COUNT_COLUMNS, duration)


def _feature_array() -> Column:
    return array(*COUNT_COLUMNS).cast("array<double>")


def fit(durations: DataFrame) -> LinearRegressionModel:
    """Fit a fixed cost plus a cost per listed, new, changed and deleted entry, using single-pass least squares."""
    examples = durations.select(
        _feature_array().alias("features"), col("seconds").alias("label")
    )
    return LinearRegression(solver="normal", weightCol="weight").fit(
        with_prior_examples(examples, len(COUNT_COLUMNS), labels=[0.0])
    )


def predict(model: LinearRegressionModel, imports: DataFrame) -> DataFrame:
    """Add `predicted_seconds`, clamped to a minimum of 0. The input must contain `COUNT_COLUMNS`."""
    return imports.withColumn(
        "predicted_seconds", greatest(linear_score(model, _feature_array()), lit(0.0))
    )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the import count and the mean absolute error in seconds."""
    metric_exprs = (
        "count(*) AS imports",
        "avg(abs(seconds - predicted_seconds)) AS mean_absolute_error",
    )
    return predictions.selectExpr(*metric_exprs).first().asDict()
