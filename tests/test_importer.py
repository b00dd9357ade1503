"""Tests for the import job, using a hand-written scan history of one tree."""

import pytest

from tests.support import assert_rows_equal, at, make_dataframe, collect_rows
from treeledger.operators import snapshots
from treeledger.operators.ledger import summarize_import_health
from treeledger.operators.listings import validate_imports
from treeledger.sources.store import Append, Store

# Each scan maps an entry name to its (type, size, mtime).
FIRST_SCAN = {
    "a.jpg": ("file", 10, 1000),
    "b.jpg": ("file", 20, 1000),
    "c.txt": ("file", 30, 1000),
    "d": ("file", 40, 1000),
    "e.jpg": ("file", 50, 1000),
}
SECOND_SCAN = {
    "a.jpg": ("file", 10, 1000),
    "b.jpg": ("file", 21, 1001),
    "c.txt": ("file", 31, 1000),
    "d": ("directory", 4096, 999),
    "f.jpg": ("file", 60, 1000),
}
SCANS = {
    1: FIRST_SCAN,
    2: SECOND_SCAN,
    3: SECOND_SCAN,
    4: {**SECOND_SCAN, "e.jpg": FIRST_SCAN["e.jpg"]},
    5: {},
}
SCANS[6] = {**SECOND_SCAN, "g": ("link", 1, 1)}
OUTCOME_COLUMNS = ("import_id", "outcome", "rejection")
OTHER_TREE_ENTRY = (9, "/r/a.jpg", ".jpg", "file", 1, at(1), 0, 0)


@pytest.fixture
def catalog(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.latest().commit(
        Append(
            "catalog_entries",
            make_dataframe(spark, "catalog_entries", [OTHER_TREE_ENTRY]),
        )
    )
    return store


def read_import_outcomes(version) -> dict:
    return {
        import_id: rejection or outcome
        for import_id, outcome, rejection in collect_rows(
            version.read("import_outcomes"), *OUTCOME_COLUMNS
        )
    }


def test_single_import_per_tree_is_merged_without_window_functions(spark):
    existing_entries = [
        (name, entry_type, size, at(mtime_ms + 0.5))
        for name, (entry_type, size, mtime_ms) in FIRST_SCAN.items()
    ]
    entries = [
        (tree_id, f"/r/{name}", None, *values, 1, 2)
        for tree_id in (1, 3, 4, 5)
        for name, *values in existing_entries
    ]
    # Trees 1-5 are changed, new, emptied, rejected and not imported, respectively. Import 10 is not pending.
    scans = {
        (1, 10): FIRST_SCAN,
        (1, 11): SECOND_SCAN,
        (2, 12): FIRST_SCAN,
        (4, 14): {**SECOND_SCAN, "g": ("file", 1, None)},
    }
    listing_rows = [
        (*key, f"/r/{name}", *values)
        for key, scan in scans.items()
        for name, values in scan.items()
    ]
    listing_rows.append((1, 11, "/r/e.jpg", None, None, None, "EACCES"))
    entries = make_dataframe(spark, "catalog_entries", entries)
    listings = make_dataframe(spark, "listings", listing_rows)
    imports = make_dataframe(
        spark,
        "imports",
        [(10 + tree_id, tree_id, "/r", True, at(0)) for tree_id in (1, 2, 3, 4)],
    )
    validation_results = validate_imports(imports, listings)

    effects = snapshots.compute_listing_effects(entries, listings, validation_results)
    plan = effects._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    expected = collect_rows(
        snapshots.select_import_effects(
            snapshots.build_path_history(entries, listings, validation_results)
        ),
        *effects.columns,
    )
    assert len(expected) == 16
    assert_rows_equal(effects, expected)
