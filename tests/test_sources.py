"""Tests for filesystem sources, file contents, TSV files and scratch storage."""

import hashlib
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tests.support import assert_rows_equal, at, make_dataframe
from treeledger.sources import contents
from treeledger.sources.contents import (
    DiskContentSource,
    resolve_mounted_path,
    write_files,
)
from treeledger.sources.scratch import (
    CHECKPOINT_DIR_CONFIG_KEY,
    materialize,
    scratch_scope,
    get_session_folder,
)
from treeledger.sources.tsv import read_entries_tsv, write_entries_tsv

ROOTS_SCHEMA = "tree_id long, root_path string"


@pytest.fixture
def tree(tmp_path):
    for name in [
        ".galleryrc",
        "_DSC1.jpg",
        "_u/c.jpg",
        "t\tn\n/back\\ ",
        "é/%",
        *(f"wide/{n}" for n in range(40)),
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "deep" / "/".join("d" * 30)).mkdir(parents=True)
    (tmp_path / "empty").touch()
    os.utime(tmp_path / "empty", ns=(0, -1))
    (tmp_path / "loop").symlink_to(".")
    (tmp_path / "broken").symlink_to("nowhere")
    (tmp_path / "alias").symlink_to("_DSC1.jpg")
    os.mkfifo(tmp_path / "pipe")
    return tmp_path


def expected_listing_row(path: Path) -> tuple:
    entry_type = (
        "link"
        if path.is_symlink()
        else "directory" if path.is_dir() else "file" if path.is_file() else "other"
    )
    return (
        str(path),
        entry_type,
        path.lstat().st_size,
        path.lstat().st_mtime_ns // 10**6,
    )


def test_disk_content_source_reads_regular_files_only(spark, tree):
    names = [
        ".galleryrc",
        "empty",
        "alias",
        "é/%",
        "pipe",
        "loop",
        "broken",
        "absent",
        "nul\0",
    ]
    files = make_dataframe(
        spark,
        "tree_id long, path string, name string",
        [(1, f"{tree}/{name}", name) for name in names],
    )
    expected = [
        (".galleryrc", b".galleryrc"),
        ("empty", b""),
        ("alias", b"_DSC1.jpg"),
        ("é/%", "é/%".encode()),
    ]
    assert_rows_equal(
        DiskContentSource().fetch(files).select("name", "content"), expected
    )


def test_write_files_rejects_directory_not_shared_with_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        contents, "resolved_folder", lambda *_: str(tmp_path / "as an executor sees it")
    )
    with pytest.raises(Exception, match="is not shared with this executor"):
        write_files(
            make_dataframe(spark, "file_name string, content binary", [("a", b"1")]),
            str(tmp_path / "new"),
        )


def test_write_files_is_idempotent_and_leaves_no_extra_files(spark, tmp_path):
    df = make_dataframe(
        spark,
        "file_name string, content binary",
        [("a", b"1"), ("b.gz", b"2"), ("c", None)],
    )
    for folder in (str(tmp_path / "new"), f"file://{tmp_path}/new"):
        assert_rows_equal(write_files(df, folder), [("a",), ("b.gz",), ("c",)])
    assert {file.name: file.read_bytes() for file in (tmp_path / "new").iterdir()} == {
        "a": b"1",
        "b.gz": b"2",
    }


@hypothesis_settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text('\\\\\\tnrsN\t\n\r" \0﻿ é', max_size=6),
        min_size=100,
        max_size=100,
        unique=True,
    )
)
def test_tsv_round_trip_preserves_values(spark, tmp_path_factory, texts):
    rows = [
        (-1, text, text or None, "file", 2**62, at(n - 50), 1, 2)
        for n, text in enumerate([*texts, "", "\\N"])
    ]
    folder = str(tmp_path_factory.mktemp("tsv") / "entries")
    write_entries_tsv(make_dataframe(spark, "catalog_entries", rows), folder)
    assert_rows_equal(read_entries_tsv(spark, folder), rows)


def test_tsv_read_fails_on_missing_field(spark, tmp_path):
    (tmp_path / "part").write_text("1\t/a\n")
    with pytest.raises(SparkRuntimeException, match="expected 8 tab-separated fields"):
        read_entries_tsv(spark, str(tmp_path)).collect()


def test_materialize_uses_checkpoint_dir_and_scratch_scope_removes_only_its_own_files(
    spark,
):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY)
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = [
            Path(resolve_mounted_path(file))
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert scoped_files and all(
            file.exists() and file.is_relative_to(checkpoint_dir)
            for file in scoped_files
        )
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        get_session_folder(cluster_session)
