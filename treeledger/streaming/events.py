"""Consumers that transform the at-least-once event stream into downstream tables.

None uses a watermark: duplicates can arrive arbitrarily late, and a first occurrence must never be dropped as late
data. The state is one small row per import, stored in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, struct
from pyspark.sql.streaming import StreamingQuery

from treeledger.functions.events import COUNT_COLUMNS
from treeledger.operators.feeds import file_changes
from treeledger.operators.messages import (
    decode_messages,
    filter_invalid_messages,
    filter_valid_messages,
)
from treeledger.sources.store import Append, Change, SetMetadata, Store, Version
from treeledger.sources.tables import IMPORT_KEY
from treeledger.streaming.consumer import subscribe

_BLOCKED_METADATA_KEY = "strict/blocked"


class MalformedMessage(Exception):
    """Raised when a strict consumer encounters a malformed message."""


def keep_first_event_per_import(messages: DataFrame) -> DataFrame:
    """Deduplicate the stream by import, keeping the first valid message for each.

    `dropDuplicates` would shuffle every duplicate and keep an arbitrary one within a batch. Aggregating keeps the
    lowest message id and combines duplicates before the shuffle. An event is emitted only if all its occurrences are
    in the current batch.
    """
    events = filter_valid_messages(decode_messages(messages)).withColumn(
        "batch_time", current_timestamp()
    )
    aggregated = events.groupBy(IMPORT_KEY).agg(
        F.min(struct("batch_time", "message_id", "sent_at", *COUNT_COLUMNS)).alias(
            "first"
        ),
        F.max("batch_time").alias("last_batch_time"),
    )
    return (
        aggregated.filter("first.batch_time = last_batch_time")
        .select(*IMPORT_KEY, "first.*")
        .drop("batch_time")
    )


def deduplicate_events(
    messages: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each import's event to the `unique_events` table exactly once."""
    return subscribe(
        keep_first_event_per_import(messages),
        store,
        "dedup",
        lambda _, batch: [Append("unique_events", batch)],
        trigger_interval,
    )


def expand_events(
    messages: DataFrame,
    catalog: Store,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the file-level changes for each import's event to the `file_changes` table exactly once."""

    def handle_batch(_: Version, imports: DataFrame) -> list[Change]:
        snapshot = catalog.latest()
        entries, tombstones = (
            snapshot.read(table, near=imports)
            for table in ("catalog_entries", "tombstones")
        )
        return [Append("file_changes", file_changes(entries, tombstones, imports))]

    return subscribe(
        keep_first_event_per_import(messages),
        store,
        "change-feed",
        handle_batch,
        trigger_interval,
    )


def consume_strictly(
    messages: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Record messages in the `handled_messages` table in id order, stopping at the first malformed message.

    That message is recorded as 'blocked' and fails the query with `MalformedMessage`, including on every restart.
    """

    def handle_batch(_: Version, decoded: DataFrame) -> list[Change]:
        (blocked_id,) = (
            filter_invalid_messages(decoded).agg(F.min("message_id")).first()
        )
        consumed = (
            decoded
            if blocked_id is None
            else decoded.filter(col("message_id") <= blocked_id)
        )
        state = expr("if(status = 'ok', 'handled', 'blocked')")
        append = Append("handled_messages", consumed.withColumn("state", state))
        return (
            [append]
            if blocked_id is None
            else [append, SetMetadata(_BLOCKED_METADATA_KEY, str(blocked_id))]
        )

    def raise_if_blocked(version: Version) -> None:
        if _BLOCKED_METADATA_KEY in version.notes:
            raise MalformedMessage(
                f"message {version.notes[_BLOCKED_METADATA_KEY]} is malformed"
            )

    return subscribe(
        decode_messages(messages),
        store,
        "strict",
        handle_batch,
        trigger_interval,
        check=raise_if_blocked,
    )
