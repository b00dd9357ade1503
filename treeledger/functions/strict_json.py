"""Strict JSON parsing without type coercion. `from_json` would accept single quotes and read 7 as "7"."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    expr,
    isnull,
    lit,
    regexp_extract,
    schema_of_variant,
    size,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from treeledger.frames import with_columns_evaluated_once
from treeledger.functions.exact_json import restated

_SURROGATE_ESCAPE = r"\\u[dD][89a-fA-F]"


def with_parsed_json(df: DataFrame, text: Column, keys: Sequence[str]) -> DataFrame:
    """Add a variant column `json` for reading `keys`. It is null unless `text` is exactly one strict JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array that
    ends with the text's own hash as a sentinel: trailing content either invalidates the array or displaces the hash.

    The parser also rejects duplicate keys and very deep or long values, rounds some numbers to doubles and loses lone
    surrogates. Only potentially affected values are sent to Python, where `restated` normalizes them for Spark.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    value = expr(
        "if(try_variant_get(_sealed, '$[1]', 'string') = _seal, variant_get(_sealed, '$[0]'), NULL)"
    )
    parsed_df = (
        with_columns_evaluated_once(df, _sealed=wrapped_json, _seal=sentinel)
        .withColumn("json", value)
        .drop("_sealed", "_seal")
    )

    has_double_field = lit("DOUBLE").isin(
        [schema_of_variant(get_json_field("json", key)) for key in keys]
    )
    fallback_text = when(
        isnull("json") | has_double_field | text.rlike(_SURROGATE_ESCAPE), text
    )
    normalized_df = parsed_df.withColumn(
        "_restated", restated(fallback_text, keys)
    ).withColumnRenamed("json", "_parsed")
    resolved_json = coalesce(try_parse_json("_restated"), "_parsed")
    return with_columns_evaluated_once(normalized_df, json=resolved_json).select(
        *df.columns, "json"
    )


def get_json_field(json: Column | str, key: str) -> Column:
    """Return a top-level field as a variant, or null if the key is missing or the value is not an object."""
    return try_variant_get(json, f"$.{key}", "variant")


def is_optional_string(value: Column) -> Column:
    """Return whether a field is missing or a string. An explicit JSON null counts as neither."""
    return value.isNull() | (schema_of_variant(value) == "STRING")


def as_string_array(value: Column) -> Column:
    """Cast a variant to a string array, or return null unless it is an array containing only strings."""
    elements = value.try_cast("array<string>")
    has_valid_type = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(
        has_valid_type & (size(array_compact(elements)) == size(elements)), elements
    )


def parse_digit_string(value: Column) -> Column:
    """Parse a string of ASCII digits as a long, returning null for other values or on overflow."""
    return regexp_extract(to_json(value), r'\A"([0-9]+)"\z', 1).try_cast("long")


def as_whole_number(value: Column) -> Column:
    """Cast a whole number such as 12, 12.0 or 1.2e1 to a long, returning null for other values or on overflow.

    The field must be one of the `keys` passed to `with_parsed_json`.
    """
    return to_json(value).try_cast("long")
