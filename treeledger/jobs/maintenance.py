"""Repair and cleanup jobs. Each commits one new version and returns what it changed; no files are deleted."""

import json
import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from treeledger.functions.events import EVENT_NAME
from treeledger.jobs.gallery import HIDDEN_NAMES_NOTE, RECHECK_ALL, hidden_names
from treeledger.jobs.workspace import CATALOG_TABLES
from treeledger.operators.galleries import orphaned_galleries
from treeledger.operators.items import (
    galleries_hiding,
    mark_hidden,
    number_items,
    stale_galleries,
    visible_items,
)
from treeledger.operators.ledger import find_undelivered_events
from treeledger.operators.removals import find_superseded_tombstones
from treeledger.operators.restore import first_validation_error, get_latest_valid_rows
from treeledger.operators.retirement import (
    count_purged_rows,
    build_purge_scopes,
    find_retired_trees,
    filter_to_scope,
)
from treeledger.operators.thumbnails import orphaned_thumbnails
from treeledger.session import run_concurrently
from treeledger.sources.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from treeledger.sources.store import Append, SetMetadata, Replace, Store, Version

log = logging.getLogger(__name__)


class RestoreResult(NamedTuple):
    """Restored rows with their `superseded` column, plus counts of broken, superseded, removed and restored rows."""

    entries: DataFrame
    counts: dict[str, int]


def resequence_galleries(gallery: Store) -> DataFrame:
    """Renumber galleries whose stored image order is stale and return their new items."""
    version = gallery.latest()
    galleries = version.read("galleries")
    numbered = materialize(
        number_items(galleries, version.read("images"), hidden_names(version))
    )
    stale = materialize(
        stale_galleries(galleries, version.read("gallery_items"), numbered)
    )
    items = numbered.join(stale, "gallery_id", "left_semi").drop("taken_at")
    version.commit(Replace("gallery_items", items, stale), RECHECK_ALL)
    return items


def hide_files(gallery: Store, patterns: Sequence[str]) -> DataFrame:
    """Hide images whose file name matches a wildcard pattern from all galleries and return the renumbered items.

    The patterns replace any previous ones and apply to all later numbering. Resequencing restores images that are no
    longer hidden.
    """
    version = gallery.latest()
    marked = mark_hidden(
        version.read("gallery_items"), version.read("images"), patterns
    )
    items, affected = run_concurrently(
        gallery.spark,
        lambda: materialize(visible_items(marked)),
        lambda: materialize(galleries_hiding(marked)),
    )
    version.commit(
        Replace("gallery_items", items, affected),
        SetMetadata(HIDDEN_NAMES_NOTE, json.dumps(list(patterns))),
    )
    return items


def drop_orphaned_galleries(gallery: Store, entries: DataFrame) -> DataFrame:
    """Drop and return galleries whose config is no longer in the catalog. Their grants and items are dropped too."""
    version = gallery.latest()
    tables = ("galleries", "gallery_access", "gallery_items")
    galleries, access, items = map(version.read, tables)
    orphans = materialize(orphaned_galleries(galleries, entries, access, items))
    version.commit(
        *(Replace(table, scope=orphans.select("gallery_id")) for table in tables),
        RECHECK_ALL,
    )
    return orphans


def drop_orphaned_thumbnails(gallery: Store, entries: DataFrame) -> DataFrame:
    """Drop and return thumbnails whose original no longer exists, appending their paths to `files_to_delete`."""
    version = gallery.latest()
    orphans = materialize(
        orphaned_thumbnails(version.read("thumbnails"), version.read("images"), entries)
    )
    deletion = Replace("thumbnails", scope=orphans.select("orig_sha256", "variant"))
    version.commit(deletion, Append("files_to_delete", orphans), RECHECK_ALL)
    return orphans


def expire_tombstones(catalog: Store, cutoff: datetime) -> DataFrame:
    """Drop and return tombstones older than `cutoff` that later history has superseded."""
    version = catalog.latest()
    tombstones, imports, entries = map(
        version.read, ("tombstones", "imports", "catalog_entries")
    )
    expired = materialize(
        find_superseded_tombstones(tombstones, imports, entries, cutoff)
    )
    version.commit(Replace("tombstones", scope=expired.drop("reason")))
    return expired


def requeue_lost_events(catalog: Store, messages: DataFrame) -> DataFrame:
    """Requeue and return events that are missing from both the outbox and the stream's messages."""
    version = catalog.latest()
    lost = find_undelivered_events(
        version.read("imports"), version.read("outbox"), messages
    ).filter("status = 'lost'")
    events = lost.selectExpr(
        "event_id AS id",
        f"'{EVENT_NAME}' AS name",
        "payload",
        "current_timestamp() AS queued_at",
    )
    return version.commit(Append("outbox", events)).appended_since(version, "outbox")


def restore_catalog(catalog: Store, backups: DataFrame) -> RestoreResult:
    """Overwrite the catalog with the latest valid backup rows, excluding paths that have since been removed.

    Invalid rows are written to `quarantined_entries` with their `reason` in the same commit.
    """
    version = catalog.latest()
    metrics = {
        "superseded": coalesce(F.sum("superseded"), lit(0)),
        "removed": count_if("removed"),
        "restored": count_if(~col("removed")),
    }
    (invalid_rows, invalid_count), (latest_rows, counts) = run_concurrently(
        catalog.spark,
        lambda: materialize_with_count(
            backups.withColumn("reason", first_validation_error()).filter(
                "reason IS NOT NULL"
            )
        ),
        lambda: materialize_with_metrics(
            get_latest_valid_rows(backups, version.read("tombstones")), **metrics
        ),
    )
    result = RestoreResult(
        latest_rows.filter("NOT removed").drop("removed"),
        {"broken": invalid_count, **counts},
    )
    version.commit(
        Replace("catalog_entries", result.entries),
        Replace("quarantined_entries", invalid_rows),
    )
    log.info("Rows of the backups: %s", result.counts)
    return result


def purge_retired_trees(catalog: Store, gallery: Store, cutoff: datetime) -> DataFrame:
    """Purge trees not scanned since `cutoff` from all tables and return the deleted row counts per tree and table.

    Their thumbnail paths are appended to `files_to_delete`. If both stores are the same, all changes go into a single
    commit. Otherwise the ledger is committed last, so rerunning a job interrupted between the commits completes it.
    """
    catalog_version = catalog.latest()
    gallery_version = gallery.latest()

    def read_table(table: str) -> DataFrame:
        return (
            catalog_version.read(table, near=trees)
            if table in CATALOG_TABLES
            else gallery_version.read(table)
        )

    trees = materialize(find_retired_trees(catalog_version.read("imports"), cutoff))
    scopes = build_purge_scopes(trees, read_table)
    counts = materialize(count_purged_rows(trees, scopes, read_table))
    changes = [
        Replace(table, scope=scope.drop("owner")) for table, scope in scopes.items()
    ]
    changes.append(
        Append(
            "files_to_delete",
            filter_to_scope(read_table("thumbnails"), scopes["thumbnails"]),
        )
    )
    if gallery.folder != catalog.folder:
        gallery_version.commit(
            *(change for change in changes if change.table not in CATALOG_TABLES)
        )
        changes = [change for change in changes if change.table in CATALOG_TABLES]
    catalog_version.commit(*changes)
    return counts


def compact(store: Store, *tables: str) -> Version:
    """Compact tables fragmented by many small appends into fewer files. Streaming readers do not see the rewrite."""
    version = store.latest()
    return version.commit(*(Replace(table, version.read(table)) for table in tables))
