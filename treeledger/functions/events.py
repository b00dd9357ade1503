"""Wire format of the event published when an import finishes."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, greatest, lit, struct, to_json

# Event name, event id suffix, and the payload key for each ledger count column, in payload order.
EVENT_NAME = "ImportFinished"
EVENT_ID_SUFFIX = "_done"
COUNT_KEYS = {
    "entry_count": "entryCount",
    "new_count": "newCount",
    "changed_count": "changedCount",
    "deleted_count": "deletedCount",
}

COUNT_COLUMNS = tuple(COUNT_KEYS)
CHANGE_COUNT_COLUMNS = ("new_count", "changed_count", "deleted_count")


def has_changes() -> Column:
    """Return whether a ledger row has new, changed or deleted entries and should therefore emit an event."""
    return greatest(*CHANGE_COUNT_COLUMNS) > 0


def event_id() -> Column:
    """Build the event id for a ledger row."""
    return concat(col("import_id").cast("string"), lit(EVENT_ID_SUFFIX))


def event_payload() -> Column:
    """Serialize a ledger row as compact JSON. The import id is a string because many consumers lack 64-bit integers."""
    count_fields = (col(column).alias(key) for column, key in COUNT_KEYS.items())
    return to_json(
        struct(
            col("import_id").cast("string").alias("import_id"), "tree_id", *count_fields
        )
    )
