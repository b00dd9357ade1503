"""Column expressions for '/'-separated paths. Strings are compared exactly and never trimmed."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    concat,
    contains,
    lit,
    lower,
    octet_length,
    replace,
    rtrim,
    startswith,
    substr,
    substring_index,
    when,
)

from treeledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Regex equivalent of each glob wildcard.
WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def basename(path: Column | str) -> Column:
    """Return the text after the last '/', or the whole path if there is none."""
    return substring_index(path, "/", -1)


def _strip_basename(path: Column | str, extra_bytes: int) -> Column:
    # Slicing by bytes is several times faster than by characters, and is safe at a '/' boundary.
    prefix_length = octet_length(path) - octet_length(basename(path)) - extra_bytes
    return substr(call_function("binary", path), lit(1), prefix_length).cast("string")


def folder_prefix(path: Column | str) -> Column:
    """Return the text up to and including the last '/', or an empty string if there is none."""
    return _strip_basename(path, 0)


def parent(path: Column | str) -> Column:
    """Return the text before the last '/': empty for '/a' and null for a bare name."""
    return when(contains(path, lit("/")), _strip_basename(path, 1))


def relative_to(path: Column | str, folder: Column | str) -> Column:
    """Strip the `folder` prefix from a path that starts with it, keeping the '/' that follows."""
    return substr(call_function("binary", path), octet_length(folder) + 1).cast(
        "string"
    )


def dirname(path: Column | str) -> Column:
    """Return the directory in the style of the shell's `dirname`: '/' for '/a' and '.' for a bare name."""
    parent_path = parent(path)
    return (
        when(~contains(path, lit("/")), ".")
        .when(parent_path == "", "/")
        .otherwise(parent_path)
    )


def depth(path: Column | str) -> Column:
    """Count the '/'-separated segments, including empty ones."""
    return octet_length(path) - octet_length(replace(path, lit("/"))) + 1


def first_segments(path: Column | str, num_segments: Column | str) -> Column:
    """Truncate the path to its first `num_segments` segments."""
    return call_function("substring_index", path, lit("/"), num_segments)


def extension(path: Column | str) -> Column:
    """Return the lowercased extension including its dot, or the whole lowercased basename if it has no dot."""
    name = basename(path)
    return lower(
        when(
            name.contains("."), concat(lit("."), substring_index(name, ".", -1))
        ).otherwise(name)
    )


def strip_trailing_slashes(path: Column | str) -> Column:
    """Remove all trailing slashes, so '/' becomes an empty string."""
    return rtrim(path, lit("/"))


def path_join(folder: Column | str, name: Column | str) -> Column:
    """Join a folder and a name with exactly one '/'."""
    return concat(strip_trailing_slashes(folder), lit("/"), name)


def is_under_folder(path: Column | str, folder: Column | str) -> Column:
    """Return whether the path starts with `folder` plus '/'. The match is literal, with no wildcards."""
    return startswith(path, concat(folder, lit("/")))


def matches_wildcards(path: Column, pattern: str) -> Column:
    """Return whether the whole path matches a glob pattern.

    '**' matches any text, '*' any text without '/', and '?' any single character except '/'.
    """
    tokens = re.split(r"(\*\*|\*|\?)", pattern)
    regex = "".join(WILDCARDS.get(token) or re.escape(token) for token in tokens)
    # Cheap substring checks reject most paths first, avoiding regex backtracking.
    literals = tokens[::2]
    prefilter = (
        path.startswith(literals[0])
        & path.endswith(literals[-1])
        & path.contains(max(literals, key=len))
    )
    return prefilter & path.rlike(rf"(?s)\A{regex}\z")


def _normalize_nfc_batch(names: pa.Array) -> pa.Array:
    return pa.array(
        [name and unicodedata.normalize("NFC", name) for name in names.to_pylist()],
        pa.string(),
    )


def normalize_nfc(name: Column) -> Column:
    """Normalize a name to Unicode NFC with a Python UDF, as Spark has no built-in for it. Not needed for ASCII."""
    return arrow_udf(_normalize_nfc_batch, "string")(name)
