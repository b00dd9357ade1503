"""Forecasting and ML plans. Supervised models hold out every fifth tree or import for evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from treeledger.models import file_change, import_duration
from treeledger.models.anomalies import compute_anomaly_scores
from treeledger.models.growth import forecast_growth
from treeledger.models.training import save_model
from treeledger.models.tree_profiles import cluster_trees
from treeledger.operators.listings import validate_imports
from treeledger.plans.defaults import REPORT_TIME, next_output_folder
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import read_table, read_tables

HOLDOUT_MODULUS = 5


def _with_holdout_flag(df: DataFrame, id_column: str) -> DataFrame:
    return df.withColumn("held_out", col(id_column) % HOLDOUT_MODULUS == 0)


def file_change_model(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Train and save a file change classifier, and return each file's probability of changing by the next scan."""
    imports, listings, entries = read_tables(
        spark, tables_dir, "imports", "listings", "catalog_entries"
    )
    features_df = file_change.build_file_features(entries, now)
    labeled_df = file_change.with_labels(
        features_df, listings, validate_imports(imports, listings)
    )
    dataset_df = materialize(_with_holdout_flag(labeled_df, "tree_id"))
    model = file_change.fit(dataset_df.filter("NOT held_out"))
    scored_df = file_change.score(model, dataset_df)
    save_model(
        spark,
        model,
        file_change.quality(scored_df.filter("held_out")),
        next_output_folder(spark, output_dir, "file_change"),
    )
    return scored_df.select("tree_id", "path", "held_out", "changed", "probability")


def import_duration_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an import duration model, and return each import's actual and predicted duration in seconds."""
    durations_df = _with_holdout_flag(
        import_duration.get_import_durations(read_table(spark, tables_dir, "imports")),
        "import_id",
    )
    model = import_duration.fit(durations_df.filter("NOT held_out"))
    predictions_df = import_duration.predict(model, durations_df)
    metrics = import_duration.quality(predictions_df.filter("held_out"))
    save_model(
        spark, model, metrics, next_output_folder(spark, output_dir, "import_duration")
    )
    return predictions_df.select(
        "import_id", "held_out", "seconds", "predicted_seconds"
    )


def tree_growth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each tree's growth in entries per day and forecast its entry count 90 days after its last import."""
    return forecast_growth(read_table(spark, tables_dir, "imports"))


def tree_profile_clusters(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster trees by file type distribution, save the centroids, and return each tree's cluster assignment."""
    clustering = cluster_trees(read_table(spark, tables_dir, "catalog_entries"))
    clustering.means_table(spark).write.parquet(
        next_output_folder(spark, output_dir, "cluster_means")
    )
    return clustering.trees


def import_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each import's deviation from its tree's baseline change pattern and report the type of deviation."""
    return compute_anomaly_scores(
        *read_tables(spark, tables_dir, "imports", "tombstones", "catalog_entries")
    )
