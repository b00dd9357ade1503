"""Decode and deduplicate event messages. Decoding supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, struct

from treeledger.frames import with_columns_evaluated_once
from treeledger.functions.events import COUNT_KEYS, COUNT_COLUMNS
from treeledger.functions.strict_json import (
    parse_digit_string,
    get_json_field,
    as_whole_number,
    with_parsed_json,
)
from treeledger.sources.tables import IMPORT_KEY

EVENT_FIELDS = ("import_id", "tree_id", *COUNT_COLUMNS)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add a `status` ('ok', 'not_json' or 'bad_fields') and the event fields, which are null unless it is 'ok'."""
    json_keys = {"tree_id": "tree_id", **COUNT_KEYS}
    numeric_columns = {
        name: as_whole_number(get_json_field("json", key))
        for name, key in json_keys.items()
    }
    parsed = with_parsed_json(
        messages, col("payload"), ["import_id", *json_keys.values()]
    )
    with_fields = with_columns_evaluated_once(
        parsed,
        import_id=parse_digit_string(get_json_field("json", "import_id")),
        **numeric_columns,
    )
    has_all_fields = " AND ".join(f"{name} IS NOT NULL" for name in EVENT_FIELDS)
    return with_fields.selectExpr(
        *messages.columns,
        f"CASE WHEN {has_all_fields} THEN 'ok' WHEN json IS NULL THEN 'not_json' ELSE 'bad_fields' END AS status",
        *(f"if({has_all_fields}, {name}, NULL) AS {name}" for name in EVENT_FIELDS),
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return messages that contain a valid import event."""
    return decoded.filter("status = 'ok'")


def filter_invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload and error status."""
    return decoded.filter("status != 'ok'").select(
        "message_id", "payload", "sent_at", "status"
    )


def get_announced_imports(decoded: DataFrame) -> DataFrame:
    """Return the distinct `(tree_id, import_id)` keys of the valid messages."""
    return filter_valid_messages(decoded).select(IMPORT_KEY).distinct()


def deduplicate_messages(decoded: DataFrame) -> DataFrame:
    """Deduplicate valid messages by import key and keep one row per invalid message."""
    raw_field_exprs = (
        f"if(status = 'ok', NULL, {name}) AS {name}"
        for name in ("message_id", "payload", "sent_at")
    )
    return decoded.selectExpr("status", *IMPORT_KEY, *raw_field_exprs).distinct()


def get_first_message_per_import(decoded: DataFrame) -> DataFrame:
    """Return the valid message with the lowest id for each import, with the valid message count in `copies`."""
    first_message = F.min(struct("message_id", "sent_at", *COUNT_COLUMNS)).alias(
        "first"
    )
    grouped = (
        filter_valid_messages(decoded)
        .groupBy(IMPORT_KEY)
        .agg(first_message, count("*").alias("copies"))
    )
    return grouped.select(*IMPORT_KEY, "first.*", "copies")


def build_relay_report(messages: DataFrame, earlier_messages: DataFrame) -> DataFrame:
    """For each import in the stream, count its valid messages in `earlier_messages` and flag whether it has others."""
    flagged_messages = messages.join(
        earlier_messages.selectExpr("message_id", "true AS is_earlier"),
        "message_id",
        "left",
    )
    return (
        filter_valid_messages(decode_messages(flagged_messages))
        .groupBy(IMPORT_KEY)
        .agg(
            count("is_earlier").alias("earlier_messages"),
            bool_or(isnull("is_earlier")).alias("relayed"),
        )
    )
