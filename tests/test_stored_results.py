"""Tests for the side outputs that jobs write and how reruns handle them."""

import json

from tests.awkward import payload
from tests.support import assert_rows_equal, at, collect_rows
from treeledger.plans import events, viewer
from treeledger.sources.store import Store
from treeledger.sources.tables import read_table


def test_invalid_messages_are_quarantined_with_payload(spark, awkward, tmp_path):
    invalid_df = events.message_validation(spark, awkward, str(tmp_path)).filter(
        "status != 'ok'"
    )
    messages_df = read_table(spark, awkward, "stream_messages")
    expected = collect_rows(
        messages_df.join(invalid_df.select("message_id", "status"), "message_id")
    )
    assert len(expected) == 5
    assert_rows_equal(
        Store(spark, str(tmp_path / "validation")).read("invalid_messages"), expected
    )


def test_manifest_pages_are_sorted_and_rerun_writes_to_new_directory(
    spark, awkward, tmp_path
):
    for dir_name in ("manifests", "manifests-2"):
        viewer.gallery_manifest_export(spark, awkward, str(tmp_path))
        lines = [
            line
            for file in (tmp_path / dir_name).glob("part-*")
            for line in file.read_bytes().splitlines()
        ]
        pages = [
            [picture["position"] for picture in json.loads(line)["pictures"]]
            for line in lines
        ]
        assert max(map(len, pages)) > 2 and all(page == sorted(page) for page in pages)
