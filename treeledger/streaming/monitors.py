"""Stored tables that watch the event stream.

Nothing is dropped for lateness, so no watermark could bound the state. It is kept in tables of the same store
instead, which change together with the results. Give each monitor a store of its own.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, max_by
from pyspark.sql.streaming import StreamingQuery

from treeledger.functions.events import CHANGE_COUNT_COLUMNS
from treeledger.functions.times import HOUR, MILLISECOND, utc_hour
from treeledger.operators.messages import (
    decode_messages,
    get_first_message_per_import,
    filter_valid_messages,
)
from treeledger.operators.ordering import max_preceding, with_window_columns
from treeledger.sources.scratch import materialize
from treeledger.sources.store import Append, Change, Replace, Store, Version
from treeledger.sources.tables import IMPORT_KEY, columns
from treeledger.streaming.consumer import subscribe


def _compute_hourly_volume_changes(state: Version, decoded: DataFrame) -> list[Change]:
    """A copy with a lower message id than the known one takes over as the event, whose old hour gives it back."""
    known = state.read("unique_events", near=decoded)
    earlier = known.selectExpr(*IMPORT_KEY, "message_id AS known_id")
    events = materialize(
        get_first_message_per_import(decoded)
        .join(earlier, IMPORT_KEY, "left")
        .filter("known_id IS NULL OR message_id < known_id")
    )
    takeovers = events.filter("known_id IS NOT NULL").select(IMPORT_KEY)

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.selectExpr(
            "sent_at",
            f"{sign} AS event_count",
            *(f"{sign} * {n} AS {n}" for n in CHANGE_COUNT_COLUMNS),
        )

    additions = (
        decoded.selectExpr(
            "sent_at", "1 AS message_count", "if(status = 'ok', 0, 1) AS invalid_count"
        )
        .unionByName(counted(events, 1), allowMissingColumns=True)
        .unionByName(
            counted(known.join(takeovers, IMPORT_KEY, "left_semi"), -1),
            allowMissingColumns=True,
        )
        .withColumn("hour_start", utc_hour("sent_at"))
        .drop("sent_at")
        .fillna(0)
    )
    sums = (F.sum(name).alias(name) for name in columns("hourly_volume")[1:])
    hours = (
        state.read("hourly_volume")
        .unionByName(additions)
        .groupBy("hour_start")
        .agg(*sums)
    )
    remembered = (
        Append("unique_events", events)
        if takeovers.isEmpty()
        else Replace("unique_events", events, takeovers)
    )
    return [Replace("hourly_volume", hours), remembered]


def monitor_volume(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep the table `hourly_volume`: per UTC hour the messages, the invalid ones, and the events with their counts."""
    return subscribe(
        decode_messages(messages).drop("payload"),
        store,
        "volume",
        _compute_hourly_volume_changes,
        every,
    )


def _compute_tree_status_changes(state: Version, decoded: DataFrame) -> list[Change]:
    trees = materialize(decoded.select("tree_id").distinct())
    status = state.read("tree_status", near=trees).join(trees, "tree_id", "left_semi")
    known = state.read("unique_events", near=trees).selectExpr(
        *IMPORT_KEY, "true AS known"
    )
    announced = materialize(
        get_first_message_per_import(decoded).join(known, IMPORT_KEY, "left")
    )
    events = announced.filter("known IS NULL")

    in_order = with_window_columns(
        events, ["tree_id"], ["message_id"], newest_in_batch=max_preceding("import_id")
    )
    from_events = in_order.join(
        status.select("tree_id", "latest_import_id"), "tree_id", "left"
    ).selectExpr(
        "tree_id",
        "if(import_id < greatest(newest_in_batch, latest_import_id), 1, 0) AS late_count",
        "import_id AS latest_import_id",
        "entry_count",
        "1 AS event_count",
    )
    from_repeats = announced.selectExpr(
        "tree_id", "copies - if(known, 0, 1) AS repeat_count"
    )
    updated = (
        status.unionByName(from_events, allowMissingColumns=True)
        .unionByName(from_repeats, allowMissingColumns=True)
        .groupBy("tree_id")
        .agg(
            F.max("latest_import_id").alias("latest_import_id"),
            max_by("entry_count", "latest_import_id").alias("entry_count"),
            *(
                F.sum(name).alias(name)
                for name in ("event_count", "repeat_count", "late_count")
            ),
        )
    )
    return [Replace("tree_status", updated, trees), Append("unique_events", events)]


def monitor_trees(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep the table `tree_status`: each tree's newest announced import and size, and its repeated and late events."""
    announcements = filter_valid_messages(decode_messages(messages)).drop("payload")
    return subscribe(
        announcements, store, "tree-status", _compute_tree_status_changes, every
    )


def monitor_delivery(
    imports: DataFrame,
    messages: DataFrame,
    store: Store,
    since: datetime,
    hours: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the table `delivery_lags`: whether and how fast each import finished since a time was announced.

    An import gets its row as soon as it is seen, and the row is revised whenever a message for it comes in. So the
    two streams may run ahead of each other freely, and the newest imports need not wait for a watermark.
    """
    finished = imports.filter(col("finished_at") >= since).select(
        *IMPORT_KEY, "finished_at"
    )
    sent = filter_valid_messages(decode_messages(messages)).select(
        *IMPORT_KEY, "sent_at"
    )

    def handle(state: Version, batch: DataFrame) -> list[Change]:
        deliveries = batch.filter("sent_at IS NOT NULL").select(sent.columns).distinct()
        revised = state.read("delivery_lags", near=batch)
        revised = revised.join(
            deliveries.select(IMPORT_KEY).distinct(), IMPORT_KEY, "left_semi"
        )
        arrived = batch.filter("finished_at IS NOT NULL")
        watched = arrived.select(finished.columns).union(
            revised.select(finished.columns)
        )
        lag = "unix_micros(sent_at) - unix_micros(finished_at)"
        # An inner join, unlike an outer one, can be split if one import has a flood of messages.
        matches = watched.join(
            state.read("deliveries").unionByName(deliveries), IMPORT_KEY
        )
        lags = (
            watched.unionByName(
                matches.filter(f"{lag} BETWEEN 0 AND {hours * HOUR}"),
                allowMissingColumns=True,
            )
            .groupBy(finished.columns)
            .agg(expr(f"min({lag}) DIV {MILLISECOND} AS lag_ms"))
            .withColumn("on_time", isnotnull("lag_ms"))
        )
        return [
            Replace("delivery_lags", lags, watched.select("import_id")),
            Append("deliveries", deliveries),
        ]

    return subscribe(
        finished.unionByName(sent, allowMissingColumns=True),
        store,
        "delivery",
        handle,
        every,
    )
