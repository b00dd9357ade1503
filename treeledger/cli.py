"""Catalog file trees, track their changes and keep photo galleries in sync."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from treeledger.jobs import gallery, maintenance, system
from treeledger.jobs.importer import Safeguards, reject_held, release_held
from treeledger.jobs.workspace import STORED_TABLES, Workspace
from treeledger.plans import get_query_registry
from treeledger.plans.defaults import REPORT_TIME
from treeledger.session import get_session
from treeledger.sources.contents import DiskContentSource
from treeledger.streaming.gallery import consume_gallery_events
from treeledger.streaming.relay import drain_outbox


def _parse_tree_arg(text: str) -> tuple[int, str]:
    tree_id, _, root_path = text.partition("=")
    if not tree_id.isdecimal() or not root_path:
        raise argparse.ArgumentTypeError(
            f"expected TREE_ID=FOLDER, such as 1=/mnt/photos, but got {text!r}"
        )
    return int(tree_id), os.path.abspath(root_path)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# argparse settings for each parameter accepted by a built-in query.
QUERY_OPTIONS = {
    "out": {"help": "folder for what the query stores"},
    "now": {
        "type": _parse_timestamp,
        "help": "the moment to report for, in ISO form; default: now",
    },
    "since": {
        "type": _parse_timestamp,
        "help": "the start of the period; default: 30 days ago",
    },
    "before": {
        "type": _parse_timestamp,
        "help": "the end of the period; default: 30 days ago",
    },
    "untouched_since": {"type": _parse_timestamp, "help": "default: a year ago"},
    "patterns": {"nargs": "+", "help": "wildcard patterns of paths to search for"},
    "names": {"nargs": "+", "help": "wildcard patterns of file names to hide"},
    "max_change_share": {
        "type": float,
        "help": "hold a tree that loses or rewrites more",
    },
}


def _create_roots_df(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.createDataFrame(options.trees, "tree_id long, root_path string")


def _open_workspace(spark: SparkSession, options: argparse.Namespace) -> Workspace:
    return Workspace(spark, options.state)


def _build_safeguards(options: argparse.Namespace) -> Safeguards:
    return Safeguards(options.reject_scan_errors, options.max_change_share)


def _cmd_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Scan folders, merge them into the catalog and publish an event for each changed tree."""
    system.import_directories(
        _create_roots_df(spark, options),
        _open_workspace(spark, options),
        _build_safeguards(options),
    )


def _cmd_galleries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consume the published events to update images, galleries and thumbnails."""
    workspace = _open_workspace(spark, options)
    consumer = consume_gallery_events(
        workspace, DiskContentSource(), options.thumbnails, options.name, options.every
    )
    consumer.awaitTermination()


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import folders, then update the galleries."""
    roots_df = _create_roots_df(spark, options)
    workspace = _open_workspace(spark, options)
    system.folders_to_galleries(
        roots_df, workspace, options.thumbnails, _build_safeguards(options)
    )


def _cmd_rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the gallery tables from the catalog and the source files."""
    workspace = _open_workspace(spark, options)
    gallery.rebuild_galleries(
        workspace.gallery,
        workspace.catalog.read("catalog_entries"),
        DiskContentSource(),
    )
    gallery.generate_thumbnails(
        workspace.gallery, DiskContentSource(), options.thumbnails
    )


def _cmd_clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop galleries without a config, thumbnails without an original, and superseded tombstones."""
    workspace = _open_workspace(spark, options)
    entries_df = workspace.catalog.read("catalog_entries")
    cutoff = datetime.now(UTC) - timedelta(days=options.keep_days)
    print(
        "galleries dropped:",
        maintenance.drop_orphaned_galleries(workspace.gallery, entries_df).count(),
    )
    print(
        "thumbnails dropped:",
        maintenance.drop_orphaned_thumbnails(workspace.gallery, entries_df).count(),
    )
    print(
        "tombstones dropped:",
        maintenance.expire_tombstones(workspace.catalog, cutoff).count(),
    )


def _cmd_resequence(spark: SparkSession, options: argparse.Namespace) -> None:
    """Renumber the items of galleries whose picture order is stale."""
    print(
        "items renumbered:",
        maintenance.resequence_galleries(
            _open_workspace(spark, options).gallery
        ).count(),
    )


def _cmd_hide(spark: SparkSession, options: argparse.Namespace) -> None:
    """Exclude current and future pictures with matching file names from all galleries."""
    print(
        "items renumbered:",
        maintenance.hide_files(
            _open_workspace(spark, options).gallery, options.names
        ).count(),
    )


def _cmd_requeue(spark: SparkSession, options: argparse.Namespace) -> None:
    """Republish events that never reached the event stream."""
    workspace = _open_workspace(spark, options)
    requeued_df = maintenance.requeue_lost_events(
        workspace.catalog, workspace.events.read("stream_messages")
    )
    drain_outbox(workspace.catalog, workspace.events)
    print("events sent again:", requeued_df.count())


def _cmd_release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the held imports of the given trees and publish their events."""
    workspace = _open_workspace(spark, options)
    release_held(workspace.catalog, options.tree_ids)
    drain_outbox(workspace.catalog, workspace.events)


def _cmd_reject(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reject held imports so that their trees resume from the last applied state."""
    reject_held(_open_workspace(spark, options).catalog, options.import_ids)


def _cmd_purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Purge trees that are no longer scanned from all tables."""
    workspace = _open_workspace(spark, options)
    maintenance.purge_retired_trees(
        workspace.catalog, workspace.gallery, options.since
    ).show(truncate=False)


def _cmd_exif(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the image table with EXIF metadata from the picture files."""
    gallery.backfill_exif(
        _open_workspace(spark, options).gallery, DiskContentSource()
    ).groupBy("status").count().show()


def _cmd_obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders of old versions that are safe to delete."""
    workspace = _open_workspace(spark, options)
    for store in (workspace.catalog, workspace.events, workspace.gallery):
        for folder in store.obsolete_folders(options.keep_versions):
            print(folder)


def _cmd_show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the first rows of a stored table, such as import_outcomes, scan_errors or skipped_files."""
    _open_workspace(spark, options).read(options.table).filter(options.where).show(
        truncate=False
    )


def _cmd_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the current tables to a new folder, one <name>.parquet per table."""
    _open_workspace(spark, options).export(options.tables)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query over a folder of tables."""
    query = get_query_registry()[options.query]
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    elapsed = datetime.now(UTC) - REPORT_TIME
    time_defaults = {
        name: default + elapsed
        for name, default in defaults.items()
        if isinstance(default, datetime)
    }
    overrides = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unknown_params := sorted(overrides.keys() - defaults.keys()):
        raise SystemExit(
            f"{options.query} has no parameter {', '.join(unknown_params)}"
        )
    result_df = query(spark, options.tables, **time_defaults | overrides)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    state_args, tree_args, thumbnail_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    state_args.add_argument(
        "--state",
        required=True,
        help="folder that holds the catalog, events and gallery tables",
    )
    tree_args.add_argument(
        "trees", nargs="+", type=_parse_tree_arg, metavar="TREE_ID=FOLDER"
    )
    tree_args.add_argument(
        "--reject-scan-errors",
        action="store_true",
        help="skip a tree that could not be read in full",
    )
    tree_args.add_argument(
        "--max-change-share",
        type=float,
        help="hold a tree that loses or rewrites more, such as 0.5",
    )
    thumbnail_args.add_argument(
        "--thumbnails", required=True, help="folder to write thumbnails to"
    )

    parser = argparse.ArgumentParser(prog="treeledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            parents=parents,
            **kwargs,
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("import", _cmd_import, state_args, tree_args)
    galleries_parser = add_command(
        "galleries", _cmd_galleries, state_args, thumbnail_args
    )
    galleries_parser.add_argument(
        "--name", default="gallery", help="name under which progress is kept"
    )
    galleries_parser.add_argument(
        "--every",
        help="keep running and look for events at this interval, such as '1 minute'",
    )
    add_command("run", _cmd_run, state_args, tree_args, thumbnail_args)
    add_command("rebuild", _cmd_rebuild, state_args, thumbnail_args)
    add_command("clean", _cmd_clean, state_args).add_argument(
        "--keep-days", type=int, default=30, help="keep all newer tombstones"
    )
    add_command("resequence", _cmd_resequence, state_args)
    add_command("hide", _cmd_hide, state_args).add_argument(
        "names", nargs="*", metavar="NAME", help="such as cover.jpg or '.*'"
    )
    add_command("requeue", _cmd_requeue, state_args)
    add_command("release", _cmd_release, state_args).add_argument(
        "tree_ids", nargs="+", type=int, metavar="TREE_ID"
    )
    add_command("reject", _cmd_reject, state_args).add_argument(
        "import_ids", nargs="+", type=int, metavar="IMPORT_ID"
    )
    purge_parser = add_command("purge", _cmd_purge, state_args)
    purge_parser.add_argument(
        "--since",
        type=_parse_timestamp,
        required=True,
        help="keep the trees scanned since then",
    )
    add_command("exif", _cmd_exif, state_args)
    obsolete_parser = add_command("obsolete", _cmd_obsolete, state_args)
    obsolete_parser.add_argument(
        "--keep-versions",
        type=int,
        default=10,
        help="versions that running jobs may still read",
    )
    show_parser = add_command("show", _cmd_show, state_args)
    show_parser.add_argument(
        "table", choices=STORED_TABLES, metavar="TABLE", help=", ".join(STORED_TABLES)
    )
    show_parser.add_argument(
        "--where", default="true", help="SQL condition on the rows"
    )
    add_command("export", _cmd_export, state_args).add_argument(
        "--tables", required=True, help="folder to create"
    )

    queries = get_query_registry()
    epilog = "queries:\n" + "\n".join(
        f"  {name}: {query.__doc__}" for name, query in queries.items()
    )
    query = add_command(
        "query",
        _cmd_query,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("query", choices=queries, metavar="QUERY")
    query.add_argument(
        "--tables", required=True, help="folder that holds one <name>.parquet per table"
    )
    query.add_argument(
        "--save",
        help="write the whole result to this new folder instead of showing its first rows",
    )
    for name, settings in QUERY_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in the active Spark session, creating one if needed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "trees" in options and len(dict(options.trees)) < len(options.trees):
        parser.error("each folder needs a tree id of its own")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("treeledger").setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or get_session(), options)
