"""Compare the queries that decode images and configs with a row-by-row reference implementation."""

from datetime import UTC, datetime
from operator import attrgetter
from pathlib import Path

import pytest

from tests.brute_force import (
    PICTURE_EXTENSIONS,
    System,
    dirname,
    inspect_picture,
    parse_config,
)
from tests.support import assert_rows_equal, collect_rows, submit_for_selected_tests
from treeledger.jobs.workspace import Workspace
from treeledger.operators.ordering import GROUP_LIMIT_SETTING
from treeledger.plans import galleries


def assert_gallery_items(result, system):
    assert_rows_equal(result, map(attrgetter(*result.columns), system.shown()))


def assert_thumbnail_files(folder, expected):
    dimensions = {
        file.name: inspect_picture(file.read_bytes(), None)[2:4]
        for file in Path(folder).iterdir()
    }
    assert dimensions == {name: (w, h) for _, _, _, name, w, h in expected if name}


def check_image_metadata(spark, tables, _):
    system = System(tables)
    expected = [
        (*key, *inspect_picture(system.contents.get(key), entry.mtime))
        for key, entry in system.entries.items()
        if entry.type == "file"
        and entry.ext1 in PICTURE_EXTENSIONS
        and system.images.get(key, [None])[0] != entry.last_change_at
    ]
    assert_rows_equal(galleries.image_metadata(spark, tables), expected)


def check_image_sync(spark, tables, _):
    expected = [
        (*key, *image) for key, image in System(tables).refresh().images.items()
    ]
    assert_rows_equal(galleries.image_sync(spark, tables), expected)


def check_config_validation(spark, tables, _):
    system, expected = System(tables), []
    for key, entry in system.entries.items():
        if entry.ext1 == ".galleryrc":
            *fields, accounts = parse_config(entry.path, system.contents.get(key))
            expected.append(
                (
                    *key,
                    dirname(entry.path),
                    *fields,
                    None if accounts is None else len(accounts),
                )
            )
    assert_rows_equal(galleries.gallery_config_validation(spark, tables), expected)


def check_config_sync(spark, tables, _):
    system = System(tables).refresh()
    start_time = datetime.now(UTC)
    rows = collect_rows(galleries.gallery_config_sync(spark, tables))
    assert_rows_equal(
        [row[:-1] for row in rows],
        [(root, *gallery) for root, gallery in system.galleries.items()],
    )
    created_at_by_root = {
        gallery.root_path: gallery.created_at for gallery in system.given.galleries
    }
    assert all(
        (
            created_at == created_at_by_root[root]
            if root in created_at_by_root
            else created_at >= start_time
        )
        for root, *_, created_at in rows
    )


def check_access_sync(spark, tables, _):
    previous_access = System(tables).access
    refreshed = System(tables).refresh()
    expected = [
        (root, account, status)
        for root in refreshed.galleries
        for status, accounts in {
            "granted": refreshed.access[root] - previous_access[root],
            "revoked": previous_access[root] - refreshed.access[root],
            "kept": previous_access[root] & refreshed.access[root],
        }.items()
        for account in accounts
    ]
    assert_rows_equal(galleries.gallery_access_sync(spark, tables), expected)


def check_thumbnail_generation_and_its_rerun(spark, tables, out):
    expected = System(tables).thumbnails()
    assert_rows_equal(galleries.thumbnail_generation(spark, tables, str(out)), expected)
    assert_thumbnail_files(out / "thumbnails", expected)
    recorded_paths = {
        path
        for (path,) in collect_rows(
            Workspace(spark, str(out)).gallery.read("thumbnails"), "thumb_path"
        )
    }
    assert recorded_paths >= {str(file) for file in (out / "thumbnails").iterdir()}
    assert_rows_equal(
        galleries.thumbnail_generation(spark, tables, str(out)),
        [r for r in expected if r[2] == "failed"],
    )


def check_refresh(spark, tables, out):
    system = System(tables).refresh()
    assert_gallery_items(galleries.gallery_refresh(spark, tables, str(out)), system)
    assert_thumbnail_files(out / "thumbnails", system.thumbnails())


def check_consumer(spark, tables, _):
    system, expected = System(tables).refresh(), []
    gallery_items = system.shown()
    for root, (tree_id, name, _, _) in system.galleries.items():
        paths = [item.path for item in gallery_items if item.root_path == root]
        first_and_last_paths = (paths[0], paths[-1]) if paths else (None, None)
        expected.append(
            (
                root,
                tree_id,
                name,
                len(system.access[root]),
                len(paths),
                *first_and_last_paths,
            )
        )
    assert_rows_equal(galleries.gallery_consumer_stream(spark, tables), expected)


def check_full_rebuild(spark, tables, _):
    assert_gallery_items(
        galleries.gallery_full_rebuild(spark, tables), System(tables).rebuild()
    )


def check_whole_system_and_its_rerun(spark, tables, out):
    system = System(tables).import_waiting().refresh()
    assert_gallery_items(galleries.import_to_gallery(spark, tables, str(out)), system)
    assert_thumbnail_files(out / "thumbnails", system.thumbnails())

    versions = sorted(out.glob("*/versions/*"))
    assert_gallery_items(galleries.import_to_gallery(spark, tables, str(out)), system)
    assert sorted(out.glob("*/versions/*")) == versions


CHECKS = [
    check_whole_system_and_its_rerun,
    check_full_rebuild,
    check_consumer,
    check_refresh,
    check_thumbnail_generation_and_its_rerun,
    check_access_sync,
    check_config_sync,
    check_config_validation,
    check_image_sync,
    check_image_metadata,
]


def run_checks(request, spark, tables, tmp_path_factory):
    output_dirs = {check: tmp_path_factory.mktemp(check.__name__) for check in CHECKS}
    return submit_for_selected_tests(
        request, "check", lambda check: check(spark, tables, output_dirs[check])
    )


@pytest.fixture(scope="module")
def checked_on_sample(request, spark, sample, tmp_path_factory):
    return run_checks(request, spark, sample, tmp_path_factory)


@pytest.fixture(scope="module")
def checked_on_awkward(request, spark, settings, awkward, tmp_path_factory):
    with settings({GROUP_LIMIT_SETTING: 3}):
        return run_checks(request, spark, awkward, tmp_path_factory)


@pytest.mark.parametrize("check", CHECKS)
def test_matches_reference_on_sample_tables(checked_on_sample, check):
    checked_on_sample[check].result()


@pytest.mark.parametrize("check", CHECKS)
def test_matches_reference_on_edge_case_tables_with_split_groups(
    checked_on_awkward, check
):
    checked_on_awkward[check].result()
