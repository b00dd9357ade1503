"""Queries that publish, validate and consume events. Streaming queries stop after processing all available data."""

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from treeledger.jobs.workspace import Workspace
from treeledger.operators.feeds import file_changes
from treeledger.operators.ledger import find_undelivered_events
from treeledger.operators.messages import (
    decode_messages,
    filter_invalid_messages,
    build_relay_report,
)
from treeledger.plans.defaults import MONTH_BEFORE, open_catalog_store, get_run_folder
from treeledger.sources.store import Replace, Store
from treeledger.sources.tables import read_table, read_tables, read_table_stream
from treeledger.streaming import events, monitors
from treeledger.streaming.relay import drain_outbox


def _open_store(spark: SparkSession, out: str | None, name: str) -> Store:
    return Store(spark, f"{get_run_folder(spark, out)}/{name}")


def _read_message_stream(spark: SparkSession, tables: str) -> DataFrame:
    return read_table_stream(spark, tables, "stream_messages")


def outbox_recovery(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Drain the outbox into the event stream and report existing and newly relayed messages per import."""
    workspace = Workspace(spark, get_run_folder(spark, out)).adopt(tables)
    drain_outbox(workspace.catalog, workspace.events)
    return build_relay_report(
        workspace.events.read("stream_messages"),
        read_table(spark, tables, "stream_messages"),
    )


def message_validation(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return each message's validation status and parsed fields, storing invalid messages with their raw payload."""
    decoded = decode_messages(read_table(spark, tables, "stream_messages"))
    _open_store(spark, out, "validation").latest().commit(
        Replace("invalid_messages", filter_invalid_messages(decoded))
    )
    return decoded.drop("payload", "sent_at")


def event_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return completed imports whose event is missing from the stream, with a payload to resend for lost events."""
    return find_undelivered_events(
        *read_tables(spark, tables, "imports", "outbox", "stream_messages")
    )


def change_feed(
    spark: SparkSession, tables: str, since: datetime = MONTH_BEFORE
) -> DataFrame:
    """Return entries added, changed or deleted at or after `since`, classified as image, config or other."""
    imports, entries, tombstones = read_tables(
        spark, tables, "imports", "catalog_entries", "tombstones"
    )
    return file_changes(
        entries, tombstones, imports.filter(imports.finished_at >= since)
    ).drop("ext1")


def event_dedup_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once event stream into a table with exactly one row per import."""
    store = _open_store(spark, out, "dedup")
    events.deduplicate_events(
        _read_message_stream(spark, tables), store
    ).awaitTermination()
    return store.read("unique_events")


def strict_consumer_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Run a consumer that fails fast on malformed messages, allowing one restart, and return the messages it reached."""
    store = _open_store(spark, out, "strict")
    for _attempt in ("start", "restart"):
        try:
            events.consume_strictly(
                _read_message_stream(spark, tables), store
            ).awaitTermination()
            break
        except StreamingQueryException as exc:
            if events.MalformedMessage.__name__ not in str(exc):
                raise
    return store.read("handled_messages")


def change_feed_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Expand each import's event into its file-level changes."""
    store = _open_store(spark, out, "change-feed")
    events.expand_events(
        _read_message_stream(spark, tables),
        open_catalog_store(spark, tables, out),
        store,
    ).awaitTermination()
    return store.read("file_changes")


def change_volume_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Aggregate message counts, invalid message counts and change volume by hour."""
    store = _open_store(spark, out, "volume")
    monitors.monitor_volume(
        _read_message_stream(spark, tables), store
    ).awaitTermination()
    return store.read("hourly_volume")


def tree_status_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Track each tree's latest reported entry count, handling duplicate and out-of-order events."""
    store = _open_store(spark, out, "tree-status")
    monitors.monitor_trees(
        _read_message_stream(spark, tables), store
    ).awaitTermination()
    return store.read("tree_status")


def delivery_lag_stream(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    since: datetime = MONTH_BEFORE,
) -> DataFrame:
    """Join the ledger and event streams to check whether each import's event was published within an hour."""
    store = _open_store(spark, out, "delivery")
    imports = read_table_stream(spark, tables, "imports")
    monitors.monitor_delivery(
        imports, _read_message_stream(spark, tables), store, since
    ).awaitTermination()
    return store.read("delivery_lags").drop("finished_at")
