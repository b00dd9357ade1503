"""Tests for the operators that mitigate data skew and the physical plans they produce."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    make_dataframe,
    collect_rows,
    run_sql,
    arrow_to_rows,
    write_tables,
)
from treeledger.frames import prefilter_by_keys, shuffle_if_large
from treeledger.operators import fingerprints, ordering, similarity
from treeledger.operators.components import connected_components
from treeledger.operators.listings import validate_imports
from treeledger.operators.similarity import find_similar_directories
from treeledger.operators.skew import (
    SALT_COLUMN,
    join_aggregate,
    many_to_many_join,
    salt_hot_keys_and_join,
)
from treeledger.operators.snapshots import select_import_effects, build_path_history
from treeledger.plans import galleries, storage, storage_sql
from treeledger.session import estimate_size_bytes, choose_task_count
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import read_table, read_tables


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(df) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_formatted_plan(df))


def test_window_columns_match_native_window_and_split_hot_key_across_partitions(
    spark, settings
):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 101) AS key",
        "hash(id) % 5 AS tied",
        "hash(id) AS value",
    )
    order_by = [desc("tied"), "id"]
    with settings(
        {
            ordering.GROUP_LIMIT_SETTING: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    ):
        result = ordering.with_window_columns(
            df,
            ["key"],
            order_by,
            place=ordering.position(),
            total=ordering.sum_preceding("value"),
            peak=ordering.max_preceding("value"),
            before=ordering.lag_value("value"),
            after=ordering.lead_value("value"),
        )
        rows_with_partition_id = collect_rows(
            result.withColumn("task", spark_partition_id())
        )
    window = Window.partitionBy("key").orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        row_number().over(window),
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.max("value").over(preceding_window),
        lag("value").over(window),
        lead("value").over(window),
    )
    assert_rows_equal(
        [row[:-1] for row in rows_with_partition_id], collect_rows(expected)
    )
    assert len({row[-1] for row in rows_with_partition_id if row[1] == 0}) > 2


def test_surrogate_ids_are_unique_deterministic_and_above_existing_ids(spark):
    df = spark.range(1000).selectExpr("id AS name", "if(id < 10, id, NULL) AS id")
    existing_ids = [spark.range(10), spark.range(500, 501)]
    ids = dict(
        collect_rows(ordering.assign_surrogate_ids(df, "id", ["name"], existing_ids))
    )
    assert ids == dict(
        collect_rows(
            ordering.assign_surrogate_ids(
                df.repartition(3), "id", ["name"], existing_ids
            )
        )
    )
    assert len(set(ids.values())) == 1000
    assert all(
        value == name if name < 10 else 500 < value < 2000
        for name, value in ids.items()
    )


def test_join_aggregate_allows_aqe_skew_join_optimization(spark, settings):
    df = spark.range(0, 200_000, 1, 16).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(low_threshold_conf):
        joined = join_aggregate(df, df.groupBy("key").count(), "key")
        assert "skew=true" in get_final_plan(
            joined.groupBy("key").agg(F.sum(col("id") * col("count")))
        )


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_many_to_many_join_distributes_hot_key_output_across_partitions(
    spark, settings, broadcast_limit
):
    left = spark.range(0, 6000, 1, 1).selectExpr(
        "id AS a", "if(id % 3 = 0, 0, id) AS key"
    )
    right = spark.range(0, 600, 1, 1).selectExpr(
        "id AS b", "if(id % 3 = 0, 0, id) AS key"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        joined = many_to_many_join(left, right, "key", spread_by="a")
        partition_sizes = [
            row_count
            for _, row_count in collect_rows(
                joined.groupBy(spark_partition_id()).count()
            )
        ]
        assert (
            sum(partition_sizes)
            == joined.distinct().count()
            == left.join(right, "key").count()
        )
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_change_detection_shuffles_once_regardless_of_pending_import_count(
    spark, sample
):
    imports, listings, entries = read_tables(
        spark, sample, "imports", "listings", "catalog_entries"
    )
    plan = get_final_plan(
        build_path_history(entries, listings, validate_imports(imports, listings))
    )
    assert re.findall(r"Exchange (\w+)\((\w+)#\w+, (\w+)#", plan) == [
        ("hashpartitioning", "tree_id", "path")
    ]
    assert plan.count("Sort [") == 1


def test_change_detection_shuffles_once_and_salts_skewed_tree_when_broadcast_is_disabled(
    spark, settings, sample
):
    imports, listings, entries = read_tables(
        spark, sample, "imports", "listings", "catalog_entries"
    )
    validation_results = validate_imports(imports, listings)
    expected = collect_rows(
        build_path_history(entries, listings, validation_results).drop(SALT_COLUMN)
    )
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, ordering.GROUP_LIMIT_SETTING: 300}
    ):
        path_history = build_path_history(entries, listings, validation_results)
        assert (
            len(
                [
                    columns
                    for columns in get_shuffled_columns(
                        select_import_effects(path_history)
                    )
                    if "path#" in columns
                ]
            )
            == 1
        )
        assert get_final_plan(path_history).count("Sort [") == 1
        assert_rows_equal(path_history.drop(SALT_COLUMN), expected)
        assert (
            path_history.filter("tree_id = 1").select(SALT_COLUMN).distinct().count()
            > 2
        )


def test_largest_files_applies_group_limit_before_shuffle(spark, sample):
    plan = get_final_plan(storage.largest_files(spark, sample))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "EqualTo(type,file)" in plan
    assert "mtime" not in plan


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1999)),
        (5000, 5000),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in range(1001, 2000)),
    ]
    assert_rows_equal(
        connected_components(make_dataframe(spark, "a long, b long", edges)), expected
    )


@pytest.mark.parametrize(
    ("tables", "limit"),
    [("sample", 10**6), ("sample", 60), ("awkward", 10**6), ("awkward", 2)],
)
def test_fingerprints_are_independent_of_tree_partitioning(
    spark, settings, request, tables, limit
):
    folder = request.getfixturevalue(tables)
    with settings({ordering.GROUP_LIMIT_SETTING: limit}):
        result = storage.directory_fingerprints(spark, folder)
        assert_rows_equal(
            result,
            brute_force.fingerprints(
                brute_force.load_input_tables(folder).catalog_entries
            ),
        )


def test_fingerprints_handle_directory_exceeding_group_limit(spark, settings, tmp_path):
    entries = [
        (
            1,
            f"/r/wide/é{n}",
            None,
            "directory" if n % 500 == 0 else "file",
            n,
            at(n),
            1,
            1,
        )
        for n in range(2600)
    ]
    entries += [
        (1, f"/r/wide/{name}", None, "file", 1, at(0), 1, 1)
        for name in ("é7/x", "é7\0", "é7.", "")
    ]
    folder = write_tables(tmp_path, catalog_entries=entries)
    with settings({ordering.GROUP_LIMIT_SETTING: 100}):
        result = storage.directory_fingerprints(spark, folder)
        assert_rows_equal(
            result,
            brute_force.fingerprints(
                brute_force.load_input_tables(folder).catalog_entries
            ),
        )


def test_leaf_only_directories_are_hashed_before_python_stage(spark):
    paths = [
        *(f"/{folder}/{n}" for folder in ("flat", "mixed") for n in range(100)),
        "/mixed/a",
        "/mixed/a/child",
    ]
    nodes = make_dataframe(
        spark,
        "path string, tree_id long, digest string, height int",
        [(path, 1, "00", 0) for path in paths],
    )
    runs = fingerprints._build_sorted_runs(nodes.withColumn("top", lit("")))
    expected = [
        ("/flat/0", True),
        ("/mixed/0", False),
        ("/mixed/a", False),
        ("/mixed/a/child", True),
    ]
    assert_rows_equal(runs.select("rest", "fills_folder"), expected)
    assert len(get_shuffled_columns(runs)) == 1


@pytest.mark.parametrize(("keys", "most_others"), [(100_000, 200), (3_000_000, 60_000)])
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, settings, keys, most_others
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered = prefilter_by_keys(
            spark.range(3 * keys), spark.range(0, 3 * keys, 3), ["id"]
        )
        true_positives, false_positives = filtered.selectExpr(
            "count_if(id % 3 = 0)", "count_if(id % 3 != 0)"
        ).first()
    assert true_positives == keys and false_positives < most_others


def test_paths_are_not_broadcast_when_uncompressed_size_exceeds_threshold(
    spark, settings
):
    files = spark.range(200_000).selectExpr(
        "concat(repeat('/folder', 12), id) AS path", "id"
    )
    df = materialize(files)
    lookup_keys = materialize(files.filter("id < 20000")).select("path")
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": 2 * estimate_size_bytes(lookup_keys)}
    ):
        filtered = prefilter_by_keys(df, lookup_keys, ["path"])
        unmatched = df.join(shuffle_if_large(lookup_keys), "path", "left_anti")
        for result in (filtered, unmatched):
            assert not re.search(
                r"BroadcastExchange\nInput \[\d+\]: .*path#", get_formatted_plan(result)
            )
        assert (filtered.filter("id < 20000").count(), unmatched.count()) == (
            20_000,
            180_000,
        )


def test_contents_are_not_shuffled_when_file_list_is_too_large_to_broadcast(
    spark, settings, sample, capsys
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        galleries.image_metadata(spark, sample).explain("formatted")
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        "content" in columns for columns in shuffle_inputs
    )


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write 300 trees that share a few paths, so that groups exceed the join block size."""
    rng, entries = random.Random(2), []
    for tree_id in range(300):
        names = (
            "abcdefg"
            if tree_id < 140
            else rng.sample("abcdefghijkl", rng.randrange(4, 12))
        )
        entries += [
            (tree_id, f"/d/{name}", name, "file", 1, at(rng.randrange(2)), 1, 1)
            for name in [*names, "all"]
        ]
    return write_tables(tmp_path_factory.mktemp("crowded"), catalog_entries=entries)


def test_near_duplicates_are_verified_without_shuffling_files_per_pair(
    spark, settings, crowded
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_inputs = get_shuffled_columns(
            find_similar_directories(read_table(spark, crowded, "catalog_entries"))
        )
    pair_shuffle_inputs = [
        columns
        for columns in shuffle_inputs
        if "set_a#" in columns and "set_b#" in columns
    ]
    assert pair_shuffle_inputs and not any(
        re.search(r"\b(name|files_a|files_b)#", columns)
        for columns in pair_shuffle_inputs
    )


@pytest.mark.parametrize(
    ("threshold", "bucket_files"), [(0.4, 2), (0.7, 4096), (1.0, 4096)]
)
def test_similar_directories_finds_all_pairs_on_skewed_data(
    spark, crowded, monkeypatch, threshold, bucket_files
):
    monkeypatch.setattr(similarity, "BUCKET_FILES", bucket_files)
    actual = find_similar_directories(
        read_table(spark, crowded, "catalog_entries"), threshold
    )
    expected = run_sql(
        crowded, storage_sql.SIMILAR_DIRECTORIES.replace(">= 0.7", f">= {threshold}")
    )
    assert Counter(collect_rows(actual)) == Counter(arrow_to_rows(expected))


def test_overlapping_trees_matches_sql_on_skewed_data(spark, crowded):
    expected = run_sql(crowded, storage_sql.OVERLAPPING_TREES)
    assert Counter(collect_rows(storage.overlapping_trees(spark, crowded))) == Counter(
        arrow_to_rows(expected)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join_and_mitigates_skew_without_aqe(
    spark, settings, how
):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup = spark.range(0, 30_000, 2).selectExpr("int(id) AS key", "-id AS value")
    expected = collect_rows(df.join(lookup, "key", how))
    assert_rows_equal(salt_hot_keys_and_join(df, lookup, ["key"], "id", how), expected)
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    ):
        rows_with_partition_id = collect_rows(
            salt_hot_keys_and_join(df, lookup, ["key"], "id", how).withColumn(
                "task", spark_partition_id()
            )
        )
    assert_rows_equal([row[:-1] for row in rows_with_partition_id], expected)
    assert max(Counter(row[-1] for row in rows_with_partition_id).values()) < 7_000


def test_task_count_rounds_up_to_multiple_of_default_parallelism(spark, settings):
    cores = spark.sparkContext.defaultParallelism
    with settings({"spark.sql.shuffle.partitions": 3 * cores + 1}):
        task_counts = [
            choose_task_count(spark.range(10 * num_tasks), 10)
            for num_tasks in (0, cores, cores + 1, 100 * cores)
        ]
    assert task_counts == [cores, cores, 2 * cores, 4 * cores]
