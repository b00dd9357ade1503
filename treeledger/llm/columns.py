"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class AliasedTable:
    """A table exposed as `rows` with internal column aliases, so caller and operator column names cannot collide."""

    def __init__(self, table: DataFrame):
        self._given = table.columns
        self.names = [f"_carried_{index}" for index in range(len(self._given))]
        self.rows = table.toDF(*self.names)

    def __getitem__(self, name: str) -> Column:
        return col(
            self.names[[original.lower() for original in self._given].index(name)]
        )

    def restore(self, df: DataFrame, **result_cols: Column) -> DataFrame:
        """Select the input columns under their original names, plus `result_cols`, which replace same-named ones."""
        name_pairs = zip(self.names, self._given)
        restored_cols = [
            result_cols.pop(name.lower(), col(alias)).alias(name)
            for alias, name in name_pairs
        ]
        return df.select(
            *restored_cols,
            *(column.alias(name) for name, column in result_cols.items()),
        )


def sanitize_text(text: Column | str) -> Column:
    """Sanitize text the same way for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key(doc_id: Column | str, text: Column | str) -> Column:
    """Build a compact join key that distinguishes documents even when their ids are null or duplicated."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return struct(doc_id.alias("doc_id"), xxhash64(text).alias("text_hash"))


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first `://` up to `/`, `?`, `#` or the end. Empty if there is no `://`."""
    return ascii_lower(regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?`, `#` or the end of the URL."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)
