"""Tests for the versioned table store and its atomic multi-table commits."""

import pytest

from tests.support import assert_rows_equal, make_dataframe, collect_rows, write_tables
from treeledger.jobs.maintenance import compact
from treeledger.sources import buckets
from treeledger.sources.buckets import BUCKET_ROWS_SETTING
from treeledger.sources.store import Append, SetMetadata, Replace, Store
from treeledger.streaming.consumer import subscribe

TOMBSTONE_ROWS = [(tree_id, "/p", None, 1) for tree_id in (-3, 0, 1, 2, 5)]


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.latest().commit(
        Append("tombstones", make_dataframe(spark, "tombstones", TOMBSTONE_ROWS))
    )
    return store


@pytest.fixture
def bucketed(spark, settings, tmp_path):
    """Yield a skewed, bucketed store: tree 0 has 500 tombstones and 100 other trees have five each."""
    df = spark.range(1000).selectExpr(
        "greatest(id DIV 5 - 99, 0)", "string(id)", "string(NULL)", "1L"
    )
    with settings({BUCKET_ROWS_SETTING: 100}):
        store = Store(spark, str(tmp_path / "bucketed"))
        store.latest().commit(
            Append("tombstones", df.toDF("tree_id", "path", "ext1", "removed_at"))
        )
        yield store


def get_bucket_dirs(files) -> set[str]:
    return {file.split("/")[-2] for file in files}


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    failing_df = spark.range(1).selectExpr(
        "id AS gallery_id", "string(raise_error('stop')) AS account"
    )
    valid_df = make_dataframe(spark, "tombstones", TOMBSTONE_ROWS[:1])
    with pytest.raises(Exception, match="stop"):
        store.latest().commit(
            Replace("tombstones", valid_df), Append("gallery_access", failing_df)
        )
    assert_rows_equal(store.read("tombstones"), TOMBSTONE_ROWS)
    assert_rows_equal(store.read("gallery_access"), [])


def test_conflicting_commit_fails_and_old_versions_stay_readable(spark, store):
    stale_version = store.latest()
    stale_version.commit(Replace("tombstones"))
    with pytest.raises(FileExistsError):
        stale_version.commit(
            Append("tombstones", make_dataframe(spark, "tombstones", TOMBSTONE_ROWS))
        )
    assert_rows_equal(store.read("tombstones"), [])
    assert_rows_equal(stale_version.read("tombstones"), TOMBSTONE_ROWS)


def test_replacing_tree_with_no_rows_rewrites_only_its_bucket(spark, bucketed):
    before_df = bucketed.read("tombstones")
    scope_df = make_dataframe(spark, "tree_id long", [(1,)])
    after_df = (
        bucketed.latest()
        .commit(Replace("tombstones", scope=scope_df))
        .read("tombstones")
    )
    assert_rows_equal(after_df, collect_rows(before_df.filter("tree_id != 1")))
    rewritten_buckets = get_bucket_dirs(
        set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    )
    assert len(rewritten_buckets) == 1 < len(get_bucket_dirs(after_df.inputFiles()))


def test_read_tree_prunes_buckets_and_skewed_tree_has_dedicated_bucket(spark, bucketed):
    for tree_id, expected_count, max_rows_scanned in [(7, 5, 100), (0, 500, 600)]:
        tree_df = bucketed.latest().read_tree("tombstones", tree_id)
        assert (
            tree_df.count() == expected_count
            and spark.read.parquet(*tree_df.inputFiles()).count() <= max_rows_scanned
        )


def test_buckets_split_as_table_grows_and_old_buckets_stay_readable(spark, bucketed):
    old_buckets = get_bucket_dirs(bucketed.read("tombstones").inputFiles())
    new_df = make_dataframe(
        spark, "tombstones", [(tree_id, "/more", None, 2) for tree_id in range(1, 2000)]
    )
    after_append = bucketed.latest().commit(Append("tombstones", new_df))
    assert len(
        get_bucket_dirs(after_append.read("tombstones").inputFiles()) - old_buckets
    ) > len(old_buckets)
    assert after_append.read_tree("tombstones", 7).count() == 6
    after_delete = after_append.commit(
        Replace("tombstones", scope=make_dataframe(spark, "tree_id long", [(0,), (7,)]))
    )
    assert_rows_equal(
        after_delete.read("tombstones"),
        collect_rows(after_append.read("tombstones").filter("tree_id NOT IN (0, 7)")),
    )


def test_large_new_table_is_written_once_with_same_layout_as_bucket_split(
    spark, bucketed, monkeypatch
):
    df = bucketed.read("tombstones")
    layouts = []
    original_write = buckets._write_buckets

    def spy_write_buckets(table, rows, layout, folder):
        layouts.append(layout)
        return original_write(table, rows, layout, folder)

    monkeypatch.setattr(buckets, "_write_buckets", spy_write_buckets)
    copied_version = (
        Store(spark, f"{bucketed.folder}-copy")
        .latest()
        .commit(Append("tombstones", df))
    )
    (layout,) = layouts
    assert (layout.modulus, len(layout.giants)) == (16, 1)
    assert_rows_equal(copied_version.read("tombstones"), collect_rows(df))

    monkeypatch.setattr(buckets, "scanned_bytes", lambda _: 0)
    split_version = (
        Store(spark, f"{bucketed.folder}-split")
        .latest()
        .commit(Append("tombstones", df))
    )
    assert len(layouts) == 3 and split_version.parts == copied_version.parts


def test_noop_commit_writes_nothing_and_metadata_persists(spark, store):
    empty_df = make_dataframe(spark, "tombstones")
    version = store.latest().commit(SetMetadata("kept", "yes"))
    changes = Replace("tombstones", empty_df, empty_df.select("tree_id")), Append(
        "outbox", make_dataframe(spark, "outbox")
    )
    assert (
        version.commit(*changes, SetMetadata("kept", "yes"))
        == version
        == store.latest()
    )
    assert (
        store.latest().notes == {"kept": "yes"}
        and version.commit(SetMetadata("kept", None)).notes == {}
    )


def test_commits_do_not_modify_source_files_of_adopted_tables(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "given", tombstones=TOMBSTONE_ROWS)
    original_bytes = (tmp_path / "given" / "tombstones.parquet").read_bytes()
    store = Store(spark, str(tmp_path / "store")).adopt(tables_dir, "tombstones")
    store.latest().commit(
        Append("tombstones", make_dataframe(spark, "tombstones", [(1, "/q", None, 2)]))
    )
    store.latest().commit(
        Replace("tombstones", scope=make_dataframe(spark, "tree_id long", [(2,)]))
    )
    expected = [*(row for row in TOMBSTONE_ROWS if row[0] != 2), (1, "/q", None, 2)]
    assert_rows_equal(
        store.adopt(tables_dir, "tombstones").read("tombstones"), expected
    )
    assert (tmp_path / "given" / "tombstones.parquet").read_bytes() == original_bytes


def test_stream_reads_appended_rows_exactly_once_and_ignores_compaction(
    spark, store, tmp_path
):
    target_store = Store(spark, str(tmp_path / "copy"))

    def run_stream():
        stream_df = store.read_stream("tombstones", files_per_batch=2)
        subscribe(
            stream_df,
            target_store,
            "copy",
            lambda _, batch_df: [Append("tombstones", batch_df)],
        ).awaitTermination()

    run_stream()
    compact(store, "tombstones").commit(
        Append("tombstones", make_dataframe(spark, "tombstones", [(1, "/q", None, 2)]))
    )
    run_stream()
    assert_rows_equal(
        target_store.read("tombstones"), [*TOMBSTONE_ROWS, (1, "/q", None, 2)]
    )


def test_rejects_store_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, str(tmp_path / "state [old]"))


def test_obsolete_folders_lists_rewritten_buckets_unused_by_retained_versions(
    spark, bucketed
):
    (first_bucket,), (second_bucket,) = (
        get_bucket_dirs(bucketed.latest().read_tree("tombstones", tree_id).inputFiles())
        for tree_id in (1, 2)
    )
    assert first_bucket != second_bucket
    for tree_id in (1, 2, 1, 1):
        df = make_dataframe(spark, "tombstones", [(tree_id, "/new", None, 2)])
        bucketed.latest().commit(Replace("tombstones", df, df.select("tree_id")))
    rewritten_dirs = [
        f"{bucketed.folder}/versions/{version:012d}/rewritten/tombstones/{first_bucket}"
        for version in (2, 4)
    ]
    assert [
        bucketed.obsolete_folders(keep_versions) for keep_versions in (0, 1, 2, 3)
    ] == [rewritten_dirs, rewritten_dirs, rewritten_dirs[:1], []]
