"""Read and write catalog rows as headerless UTF-8 TSV, for bulk loading into a database.

Special characters are escaped with a backslash and null is `\\N`, as in PostgreSQL's COPY text format. Unlike
quoting, escaping keeps every row on one line, so large files can be split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from treeledger.functions.times import iso_millis
from treeledger.sources.tables import SCHEMAS

NULL_MARKER = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _encode_field(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == StringType():
        text = _apply_replacements(value, [("\\", r"\\"), *ESCAPES.items()])
    else:
        text = (
            iso_millis(value)
            if field.dataType == TimestampType()
            else value.cast("string")
        )
    return coalesce(text, lit(NULL_MARKER))


def _decode_field(text: Column, field: StructField) -> Column:
    value = when(text != NULL_MARKER, text)
    if field.dataType == StringType():
        # Use `\s` as a placeholder for an escaped backslash, so that it cannot form an escape with the next letter.
        unescapes = [(escaped, char) for char, escaped in ESCAPES.items()]
        value = _apply_replacements(value, [(r"\\", r"\s"), *unescapes, (r"\s", "\\")])
    return value.cast(field.dataType).alias(field.name)


def write_entries_tsv(entries: DataFrame, folder: str) -> None:
    """Write catalog rows as TSV to a new folder. Timestamps have millisecond precision."""
    schema = StructType.fromDDL(SCHEMAS["catalog_entries"])
    entries.select(concat_ws("\t", *map(_encode_field, schema))).write.text(
        folder, lineSep="\n"
    )


def read_entries_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Read TSV files with the catalog schema. A line with the wrong number of fields fails the read."""
    schema = StructType.fromDDL(SCHEMAS["catalog_entries"])
    fields = split("value", "\t")
    error = raise_error(
        concat(lit(f"expected {len(schema)} tab-separated fields: "), "value")
    )
    lines = spark.read.text(folder, lineSep="\n").select(
        "value", fields.alias("fields")
    )
    validated = lines.select(
        when(size("fields") == len(schema), col("fields")).otherwise(error).alias("row")
    )
    return validated.select(
        *(_decode_field(col("row")[index], field) for index, field in enumerate(schema))
    )
