"""Named, restartable stream consumers that write to a store."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from treeledger.sources.scratch import materialize, scratch_scope
from treeledger.sources.store import Change, SetMetadata, Store, Version

BatchHandler = Callable[[Version, DataFrame], list[Change]]

# State never expires, so use RocksDB to keep it on executor disks instead of the JVM heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def subscribe(
    stream: DataFrame,
    store: Store,
    consumer_name: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
    check: Callable[[Version], None] | None = None,
) -> StreamingQuery:
    """Start a query that commits the changes returned by `handler` exactly once per micro-batch.

    Progress is tracked in the store per consumer name. The batch id is committed atomically with the changes, so a
    batch replayed after a restart is skipped. `check` runs after every batch, including replays; if it raises, the
    query fails without advancing past that batch.

    The query stops after processing all available data, unless `trigger_interval` is set, e.g. to '1 minute'.
    """
    spark = store.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Include the query id: a new checkpoint resets batch ids, but also gets a new query id.
        batch_key = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        )
        version = store.latest()
        with scratch_scope(spark):
            # Materializing the batch runs its stateful operators exactly once. Reading it through the outer session
            # gives the handler adaptive query execution, and thus skew handling, which the streaming session disables.
            materialized = materialize(batch, spark)
            if version.notes.get(consumer_name) != batch_key:
                version = version.commit(
                    *handler(version, materialized),
                    SetMetadata(consumer_name, batch_key),
                )
        if check:
            check(version)

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.folder}/consumers/{consumer_name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    return _start(stream.sparkSession, writer)


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with defaults for any state store settings that the user has not configured.

    A query copies the session config on start, so the defaults only need to be set temporarily.
    """
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONFIG[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
