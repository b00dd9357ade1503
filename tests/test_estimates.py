"""Tests for sketch error bounds and model quality on held-out data."""

import json
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    at,
    make_dataframe,
    to_epoch_millis,
    collect_rows,
    write_tables,
)
from treeledger.functions.events import COUNT_COLUMNS
from treeledger.models import file_change, import_duration
from treeledger.models.anomalies import compute_anomaly_scores
from treeledger.plans import models, storage
from treeledger.plans.defaults import REPORT_TIME
from treeledger.sources.tables import read_table


@pytest.fixture(params=["large_sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_file_entries(tables: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables}/catalog_entries.parquet").query("type == 'file'")


def test_size_quantiles_are_within_error_bounds(spark, tables):
    files = read_file_entries(tables)
    sizes_by_tree = {None: files.bytes, **dict(iter(files.groupby("tree_id").bytes))}
    result = collect_rows(storage.file_size_quantiles(spark, tables))
    assert Counter(row[:2] for row in result) == Counter(
        (tree_id, len(sizes)) for tree_id, sizes in sizes_by_tree.items()
    )
    for tree_id, _, *estimates in result:
        sizes = sizes_by_tree[tree_id].to_numpy()
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in sizes
            assert (
                (sizes < estimate).mean() - 0.005
                <= quantile
                <= (sizes <= estimate).mean() + 0.005
            )


def test_distinct_path_estimates_are_within_error_bounds(spark, tables):
    table_names = ("catalog_entries", "tombstones", "listings")
    entries, tombstones, listings = (
        pd.read_parquet(f"{tables}/{name}.parquet") for name in table_names
    )
    path_records = pd.concat(
        [entries, tombstones, listings[listings.error.isna() & listings.path.notna()]],
        join="inner",
    )
    paths_by_tree = {
        None: path_records.path,
        **dict(iter(path_records.groupby("tree_id").path)),
    }
    result = collect_rows(storage.distinct_path_estimates(spark, tables))
    assert Counter(row[:2] for row in result) == Counter(
        (tree_id, len(paths)) for tree_id, paths in paths_by_tree.items()
    )
    assert all(
        estimate == pytest.approx(len(set(paths_by_tree[tree_id])), rel=0.03)
        for tree_id, _, estimate in result
    )


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_file_change_model_beats_recency_baseline_and_scores_match_after_reload(
    spark, large_sample, tmp_path
):
    result = models.file_change_model(spark, large_sample, str(tmp_path))
    scored = (
        result.toArrow()
        .to_pandas()
        .merge(read_file_entries(large_sample), how="outer", validate="1:1")
    )
    assert scored.probability.between(0, 1).all()
    holdout = scored[scored.held_out & scored.changed.notna()].astype({"changed": bool})
    auc = roc_area(holdout.changed, holdout.probability)
    assert auc > roc_area(holdout.changed, holdout.mtime) + 0.03
    assert json.loads((tmp_path / "file_change/quality.json").read_text())[
        "roc_area"
    ] == pytest.approx(auc, abs=0.01)

    loaded_model = LogisticRegressionModel.load(str(tmp_path / "file_change/model"))
    entries = read_table(spark, large_sample, "catalog_entries")
    rescored = file_change.score(
        loaded_model, file_change.build_file_features(entries, REPORT_TIME)
    )
    assert_rows_equal(
        rescored.select("tree_id", "path", "probability"),
        collect_rows(result, "tree_id", "path", "probability"),
    )


def test_file_change_labels_match_reference_and_holdout_does_not_leak(
    spark, awkward, tmp_path
):
    system = brute_force.System(awkward)
    listed_mtimes_by_tree = {}
    catalog_mtimes = {
        key: entry.mtime
        for key, entry in system.entries.items()
        if entry.type == "file"
    }
    for tree_id, _, listing in system.accepted_listings()[::-1]:
        listed_mtimes_by_tree[tree_id] = {
            path: mtime_ms for path, _, _, mtime_ms in listing
        }
    listed_mtimes = {
        key: listed_mtimes_by_tree.get(key[0], {}).get(key[1]) for key in catalog_mtimes
    }
    expected_labels = {
        key: (
            None
            if mtime_ms is None
            else mtime_ms != to_epoch_millis(catalog_mtimes[key])
        )
        for key, mtime_ms in listed_mtimes.items()
    }
    result = models.file_change_model(spark, awkward)
    assert_rows_equal(
        result.drop("probability"),
        [(*key, key[0] % 5 == 0, label) for key, label in expected_labels.items()],
    )

    tables = generate_edge_case_tables(seed=1)
    tables["listings"] = [
        (*row[:5], 5, *row[6:]) if row[0] % 5 == 0 else row
        for row in tables["listings"]
    ]
    relabeled_result = models.file_change_model(spark, write_tables(tmp_path, **tables))
    assert_rows_equal(
        relabeled_result.drop("changed"), collect_rows(result.drop("changed"))
    )


def test_import_duration_model_matches_least_squares_fit_on_training_set(
    spark, tables, tmp_path
):
    imports = pd.read_parquet(f"{tables}/imports.parquet").dropna()
    result = (
        models.import_duration_model(spark, tables, str(tmp_path))
        .toArrow()
        .to_pandas()
        .merge(imports, how="outer")
    )
    assert result.seconds.tolist() == pytest.approx(
        (result.finished_at - result.started_at).dt.total_seconds().tolist()
    )
    design_matrix = np.c_[result[list(COUNT_COLUMNS)], np.ones(len(result))]
    train_mask = result.import_id % 5 != 0
    weights = np.linalg.lstsq(design_matrix[train_mask], result.seconds[train_mask])[0]
    assert result.predicted_seconds.tolist() == pytest.approx(
        np.maximum(design_matrix @ weights, 0), abs=1e-4
    )

    new_import = make_dataframe(
        spark, ", ".join(f"{name} long" for name in COUNT_COLUMNS), [(0, 0, 0, 0)]
    )
    predictions = import_duration.predict(
        LinearRegressionModel.load(str(tmp_path / "import_duration/model")), new_import
    )
    assert predictions.first().predicted_seconds == pytest.approx(weights[-1], abs=1e-4)


def test_tree_clusters_converge_and_beat_dominant_extension_baseline(
    spark, tables, tmp_path
):
    files = read_file_entries(tables)
    top_extensions = [
        name
        for name, _ in sorted(
            Counter(files.ext1.dropna()).items(), key=lambda item: (-item[1], item[0])
        )[:20]
    ]
    profiles = pd.crosstab(
        files.tree_id,
        files.ext1.where(files.ext1.isin(top_extensions), "/"),
        normalize="index",
    )
    clustered = models.tree_profile_clusters(spark, tables, str(tmp_path))
    result = clustered.toArrow().to_pandas().set_index("tree_id").sort_index()
    assert result.file_count.to_dict() == files.groupby("tree_id").size().to_dict()

    centroids = profiles.groupby(result.cluster).mean()
    assert (
        centroids.index.tolist() == list(range(len(centroids))) and len(centroids) <= 5
    )
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.distance.tolist() == pytest.approx(
        distances[np.arange(len(result)), result.cluster], abs=1e-9
    )
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    baseline_residuals = profiles - profiles.groupby(
        profiles[top_extensions[:5]].idxmax(axis=1)
    ).transform("mean")
    assert (result.distance**2).sum() <= (baseline_residuals**2).to_numpy().sum() + 1e-9

    saved_centroids = pd.read_parquet(tmp_path / "cluster_means").pivot_table(
        "share", "cluster", "extension"
    )
    assert saved_centroids[top_extensions].to_numpy() == pytest.approx(
        centroids[top_extensions].to_numpy()
    )


def test_detects_injected_anomalies_against_per_tree_baselines(spark):
    # Synthetic history: tree 0 always rewrites most of its files, the others rewrite few, and tree 9 is tiny.
    rng, counts = random.Random(3), {}
    for import_id in range(200):
        tree_id = import_id % 10
        baseline_range = range(880, 920) if tree_id == 0 else range(10, 30)
        entry_count, changed_count = (
            (4, 0) if tree_id == 9 else (1000, rng.choice(baseline_range))
        )
        counts[import_id] = (
            entry_count,
            *(
                (0, 0, 0)
                if tree_id == 9
                else (rng.randrange(8), changed_count, rng.randrange(8))
            ),
        )
    counts |= {
        101: (1000, 0, 900, 0),
        111: (1000, 0, 900, 0),
        102: (0, 0, 0, 1000),
        103: (9000, 8000, 20, 0),
    }
    counts |= {104: (1000, 300, 20, 300), 109: (4, 0, 1, 0)}
    imports = [
        (import_id, import_id % 10, "/r", False, at(0), at(1), *values)
        for import_id, values in counts.items()
    ]
    encrypted_entries = [
        (4, f"/r/{n}.pdf.enc", ".enc", "file", 1, at(0), 104, 104) for n in range(300)
    ]
    scores = compute_anomaly_scores(
        make_dataframe(spark, "imports", imports),
        make_dataframe(
            spark, "tombstones", [(4, f"/r/{n}.pdf", ".pdf", 104) for n in range(300)]
        ),
        make_dataframe(spark, "catalog_entries", encrypted_entries),
    )
    assert scores.count() == 200
    assert_rows_equal(
        scores.where("anomalous").select("import_id", "cause"),
        [
            (101, "rewritten"),
            (111, "rewritten"),
            (102, "deleted"),
            (103, "added"),
            (104, "resuffixed"),
        ],
    )
