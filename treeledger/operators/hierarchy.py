"""Match paths to their ancestor folders.

Checking whether a path starts with a folder plus '/' requires a pairwise comparison. Exploding each path into its
ancestors turns this into an equi-join or aggregation, at a cost of O(rows * depth).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from treeledger.functions.paths import depth, first_segments, parent
from treeledger.operators.skew import join_aggregate


def explode_path_prefixes(
    df: DataFrame, path_column: Column | str, output_column: str
) -> DataFrame:
    """Explode `path_column` into `output_column`, with one row for the full path and each prefix ending before a '/'.

    An absolute path also produces an empty prefix. A null path produces no rows.
    """
    levels = df.withColumn(
        output_column, col(path_column) if isinstance(path_column, str) else path_column
    )
    levels = levels.withColumn(
        "_level", explode(sequence(lit(1), depth(output_column)))
    )
    return levels.withColumn(
        output_column, first_segments(output_column, "_level")
    ).drop("_level")


def explode_ancestors(df: DataFrame, output_column: str = "directory") -> DataFrame:
    """Explode each row into one row per ancestor of its `path`."""
    return explode_path_prefixes(df, parent("path"), output_column)


def join_ancestors(
    df: DataFrame, ancestors: DataFrame, ancestor_column: str
) -> DataFrame:
    """Join `(tree_id, path)` rows to their `ancestors` in the same tree, whose paths are in `ancestor_column`.

    Only distinct parent folders are exploded into ancestors. The input rows are joined once, on their parent folder.
    """
    with_parent = df.withColumn("_folder", parent("path"))
    prefixes = explode_path_prefixes(
        with_parent.select("tree_id", "_folder").distinct(), "_folder", ancestor_column
    )
    matched_ancestors = join_aggregate(
        prefixes, ancestors, ["tree_id", ancestor_column]
    )
    return join_aggregate(with_parent, matched_ancestors, ["tree_id", "_folder"]).drop(
        "_folder"
    )


def with_topmost_ancestor(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `top`: the row's topmost ancestor among rows with the same keys, or its own path if it has none."""
    with_parent = df.withColumn("_parent", coalesce(parent("path"), "path"))
    candidates = explode_path_prefixes(
        with_parent.select(*keys, "_parent").distinct(), "_parent", "path"
    )
    matched_ancestors = candidates.join(
        df.select(*keys, "path"), [*keys, "path"], "left_semi"
    )
    # The shortest prefix of a path sorts first, so `min` selects the topmost ancestor.
    topmost_ancestors = matched_ancestors.groupBy(*keys, "_parent").agg(
        F.min("path").alias("top")
    )
    joined = join_aggregate(
        with_parent, topmost_ancestors, [*keys, "_parent"], "left"
    ).drop("_parent")
    return joined.withColumn("top", coalesce("top", "path"))
