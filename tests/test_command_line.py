"""End-to-end CLI tests against real files."""

import os
from datetime import UTC, datetime, timedelta

import pytest
from tests.support import write_tables
from treeledger.cli import main
from treeledger.operators.integrity import audit_constraints, find_dangling_keys
from treeledger.sources.tables import read_table


@pytest.mark.parametrize(
    ("trees", "complaint"),
    [
        (["/mnt/photos"], "expected TREE_ID=FOLDER"),
        (["1=/a", "1=/b"], "a tree id of its own"),
    ],
)
def test_import_requires_unique_tree_id_per_folder(capsys, trees, complaint):
    with pytest.raises(SystemExit):
        main(["import", "--state", "unused", *trees])
    assert complaint in capsys.readouterr().err


def test_query_parameters_are_cli_options_and_timestamps_default_to_now(
    spark, tmp_path, capsys
):
    yesterday = datetime.now(UTC) - timedelta(days=1)
    table_args = [
        "--tables",
        write_tables(
            tmp_path,
            catalog_entries=[(1, "/a/b.xyz", ".xyz", "file", 1, yesterday, 1, 1)],
        ),
    ]

    def run_query(*args: str) -> str:
        main(["query", *args, *table_args])
        return capsys.readouterr().out

    assert "future" not in run_query("file_age_size_profile")
    assert "future" in run_query("file_age_size_profile", "--now", "2020-01-01")
    assert "/a/b.xyz" in run_query("path_search", "--patterns", "**.xyz", "none")
    with pytest.raises(SystemExit, match="path_search has no parameter now"):
        run_query("path_search", "--now", "2020-01-01")


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "directory_usage: Disk usage of every directory" in capsys.readouterr().out
