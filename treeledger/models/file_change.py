"""Predict which files are likely to change by the next scan, to prioritize rescans and backups."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    unix_millis,
)

from treeledger.functions.entries import is_file
from treeledger.functions.paths import folder_prefix
from treeledger.functions.times import DAY, SECOND, seconds_between
from treeledger.models.training import linear_score, with_prior_examples
from treeledger.operators.listings import filter_listed_entries
from treeledger.operators.skew import join_aggregate
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import FILE_KEY, IMPORT_KEY

# Pseudocounts for additive smoothing, so that small groups do not get extreme edit rates.
_PRIOR_EDITED, _PRIOR_UNEDITED = 1, 9

FEATURES = {
    "log_age": "log1p(greatest(age_days, 0))",
    "dated_in_future": "age_days < 0",
    "edited_before": "edited",
    "log_age_if_edited": "if(edited, log1p(greatest(age_days, 0)), 0)",
    "log_size": "log1p(greatest(bytes, 0))",
    "touched_by_last_import": "last_change_at = tree_last_change",
    "folder_edit_odds": "folder_odds",
    "extension_edit_odds": "extension_odds",
    "tree_edit_odds": "tree_odds",
}


def build_file_features(entries: DataFrame, now: datetime) -> DataFrame:
    """Return each file in a catalog with its `mtime` and a `features` array derived only from that catalog."""
    files = entries.filter(is_file()).select(
        *(*FILE_KEY, "bytes", "mtime", "last_change_at"),
        folder_prefix("path").alias("folder"),
        coalesce("ext1", lit("")).alias("extension"),
        expr("last_change_at != first_discovery_at AS edited"),
        (seconds_between("mtime", lit(now)) * SECOND / DAY).alias("age_days"),
    )
    edit_counts = materialize(
        files.groupBy("tree_id", "folder", "extension").agg(
            count("*").alias("files"),
            count_if("edited").alias("edits"),
            F.max("last_change_at").alias("last_change"),
        )
    )
    log_odds = expr(
        f"ln((sum(edits) + {_PRIOR_EDITED}) / (sum(files - edits) + {_PRIOR_UNEDITED}))"
    )
    tree_stats = edit_counts.groupBy("tree_id").agg(
        log_odds.alias("tree_odds"), F.max("last_change").alias("tree_last_change")
    )
    folder_stats = join_aggregate(
        edit_counts.groupBy("tree_id", "folder").agg(log_odds.alias("folder_odds")),
        tree_stats,
        "tree_id",
    )
    extension_stats = edit_counts.groupBy("extension").agg(
        log_odds.alias("extension_odds")
    )
    enriched = join_aggregate(
        join_aggregate(files, extension_stats, "extension"),
        folder_stats,
        ["tree_id", "folder"],
    )
    features = array(*(expr(feature).cast("double") for feature in FEATURES.values()))
    return enriched.select(*FILE_KEY, "mtime", features.alias("features"))


def with_labels(
    files: DataFrame, listings: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Add `changed`: whether `mtime` differs in the tree's first accepted listing, or null if the file is absent."""
    first_imports = verdicts.filter("accepted AND step = 1")
    listed_mtimes = (
        filter_listed_entries(listings)
        .join(first_imports, IMPORT_KEY, "left_semi")
        .select(*FILE_KEY, "mtime_ms")
    )
    labelled = files.join(listed_mtimes, FILE_KEY, "left")
    return labelled.withColumn("changed", unix_millis("mtime") != col("mtime_ms")).drop(
        "mtime_ms"
    )


def fit(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the files with a non-null label."""
    examples = labelled.filter("changed IS NOT NULL").selectExpr(
        "features", "CAST(changed AS double) AS label"
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.003, tol=1e-4
    )
    return estimator.fit(
        with_prior_examples(examples, len(FEATURES), labels=[0.0, 1.0])
    )


def score(model: LogisticRegressionModel, files: DataFrame) -> DataFrame:
    """Add the predicted `probability` of a change to the output of `build_file_features`."""
    return files.withColumn(
        "probability", 1 / (1 + exp(-linear_score(model, col("features"))))
    )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the labelled and changed file counts, and the ROC AUC if both classes are present."""
    labelled = predictions.filter("changed IS NOT NULL").selectExpr(
        "probability", "CAST(changed AS double) AS label"
    )
    num_files, num_changed = labelled.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = evaluator.evaluate(labelled) if 0 < num_changed < num_files else None
    return {"files": num_files, "changed": num_changed, "roc_area": roc_auc}
