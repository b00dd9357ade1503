"""Compute Merkle digests of directories for top-down replica comparison."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    sha2,
    sort_array,
    struct,
    when,
)

from treeledger.functions.paths import (
    basename,
    depth,
    first_segments,
    folder_prefix,
    parent,
    relative_to,
)
from treeledger.operators.hierarchy import explode_path_prefixes
from treeledger.operators.ordering import (
    get_group_limit,
    get_max_group_size,
    position,
    with_window_columns,
)
from treeledger.operators.skew import join_aggregate
from treeledger.sources.scratch import materialize_with_count, materialize
from treeledger.sources.tables import FILE_KEY
from treeledger.tasks import map_partitions, register_pickle_by_value

register_pickle_by_value(__name__)

_SCHEMA = "tree_id long, path string, digest string, height int, is_folder boolean, is_top boolean"
_RUN_LENGTH = 1000
_DIGEST_LENGTH = 64


def compute_directory_fingerprints(entries: DataFrame) -> DataFrame:
    """Compute the `digest` and `height` of every folder, whether it has a directory row or is implied by a path.

    A leaf's digest is the SHA-256 of 'type:bytes:epoch milliseconds'. A folder's digest hashes the name, '/' and
    digest of each child in byte order of name, so it does not depend on the folder's own name or mtime.

    Each pass splits the trees into the largest subtrees that fit in one task and hashes each bottom-up by streaming
    its sorted rows. The next pass processes the remaining ancestor folders, treating the hashed subtrees as leaves.
    This needs only a few passes instead of one per tree level.
    """
    leaf_digest = "if(type = 'directory', NULL, sha2(concat_ws(':', type, bytes, unix_millis(mtime)), 256))"
    nodes = entries.selectExpr(
        "tree_id", "path", f"{leaf_digest} AS digest", "0 AS height"
    )
    pass_results = []
    while (large_folders := _find_large_folders(nodes)) is not None:
        flat_folders = large_folders.filter("is_flat")
        nested_folders = large_folders.filter("NOT is_flat").select(FILE_KEY)
        pass_results.append(
            materialize(
                _hash_subtrees(
                    _split_into_subtrees(
                        _merge_leaf_runs(nodes, flat_folders), nested_folders
                    )
                )
            )
        )
        nodes = pass_results[-1].filter("is_top").select(nodes.columns)
    pass_results.append(
        _hash_subtrees(nodes.withColumn("top", first_segments("path", lit(1))))
    )

    folders = reduce(DataFrame.union, pass_results).filter("is_folder")
    # The empty prefix of an absolute path counts as a folder only if the catalog has a directory row for it.
    empty_path_folders = entries.filter("path = '' AND type = 'directory'").selectExpr(
        "tree_id", "true AS listed"
    )
    return (
        folders.join(materialize(empty_path_folders), "tree_id", "left")
        .filter("path != '' OR listed")
        .selectExpr("tree_id", "path AS directory", "digest", "height")
    )


def _find_large_folders(nodes: DataFrame) -> DataFrame | None:
    """Return the folders too large for one task, or None if all fit. `is_flat` marks those containing only leaves."""
    limit = get_group_limit(nodes.sparkSession)
    if get_max_group_size(nodes, "tree_id") <= limit:
        return None
    child_counts = nodes.groupBy("tree_id", parent("path").alias("parent")).agg(
        F.count("*").alias("children"), F.count("digest").alias("leaves")
    )
    large_folders, count = materialize_with_count(
        explode_path_prefixes(child_counts, "parent", "path")
        .groupBy(FILE_KEY)
        .agg(
            F.sum("children").alias("size"),
            expr("bool_and(parent = path AND leaves = children) AS is_flat"),
        )
        .filter(col("size") > limit)
    )
    return large_folders if count else None


def _merge_leaf_runs(nodes: DataFrame, flat_folders: DataFrame) -> DataFrame:
    """Merge each run of leaves in `flat_folders` into one leaf that contributes the same hash input to its folder.

    SHA-256 must consume a folder's input sequentially. Merging distributes the sorting and concatenation, so only
    the hashing runs in a single task.
    """
    (max_folder_size,) = flat_folders.agg(F.max("size")).first()
    if max_folder_size is None:
        return nodes
    keys = ["tree_id", "parent"]
    with_parent = nodes.withColumn("parent", parent("path"))
    flat_parents = flat_folders.select(FILE_KEY).toDF(*keys)
    leaves = with_window_columns(
        with_parent.join(flat_parents, keys, "left_semi"),
        keys,
        ["path"],
        max_folder_size,
        place=position(),
    )
    hash_inputs = collect_list(
        struct("place", concat_ws("/", basename("path"), "digest").alias("text"))
    )
    runs = leaves.groupBy(*keys, expr(f"place DIV {_RUN_LENGTH}")).agg(
        F.min("path").alias("path"),
        array_join(sort_array(hash_inputs)["text"], "").alias("text"),
        F.max("height").alias("height"),
    )
    merged_leaves = runs.withColumn(
        "digest", relative_to("text", concat(basename("path"), lit("/")))
    )
    return (
        with_parent.join(flat_parents, keys, "left_anti")
        .select(nodes.columns)
        .union(merged_leaves.select(nodes.columns))
    )


def _split_into_subtrees(nodes: DataFrame, large_folders: DataFrame) -> DataFrame:
    """Exclude `large_folders` and add `top`, each node's subtree root, one level below its deepest large ancestor."""
    remaining_nodes = nodes.join(
        large_folders, large_folders.columns, "left_anti"
    ).withColumn("parent", parent("path"))
    large_ancestors = explode_path_prefixes(
        remaining_nodes.select("tree_id", "parent").distinct(), "parent", "path"
    ).join(large_folders, large_folders.columns)
    split_depths = large_ancestors.groupBy("tree_id", "parent").agg(
        F.max(depth("path")).alias("cut")
    )
    subtree_root = first_segments("path", expr("coalesce(cut, 0) + 1"))
    return join_aggregate(
        remaining_nodes, split_depths, ["tree_id", "parent"], "left"
    ).withColumn("top", subtree_root)


def _hash_subtrees(nodes: DataFrame) -> DataFrame:
    return map_partitions(_build_sorted_runs(nodes), _hash_partition, _SCHEMA)


def _build_sorted_runs(nodes: DataFrame) -> DataFrame:
    """Sort each subtree in one task and aggregate each run of adjacent leaves into one row, entirely in the JVM.

    A run marked `fills_folder` holds its folder's digest. Any other run becomes one leaf with the same hash input.
    """
    # Sort '/' before all other characters to get a depth-first traversal with siblings in byte order of name.
    sort_key = replace(replace("rest", lit("\0"), lit("\0\1")), lit("/"), lit("\0\0"))
    relative_nodes = nodes.select(
        "tree_id", "top", relative_to("path", "top").alias("rest"), "digest", "height"
    )
    subtrees = relative_nodes.repartition("tree_id", "top").withColumns(
        {"key": sort_key, "folder": folder_prefix("rest")}
    )
    over_clause = "OVER (PARTITION BY tree_id, top ORDER BY key)"
    with_run_ids = subtrees.selectExpr(
        "*",
        f"digest IS NOT NULL AND rest != '' AND startswith(lead(rest) {over_clause}, rest || '/') IS NOT TRUE AS is_leaf",
        f"lag(folder) {over_clause} = folder AND lag(digest) {over_clause} IS NOT NULL AS follows_leaf",
        f"startswith(lag(rest) {over_clause}, folder) IS NOT TRUE AS is_first",
        f"startswith(lead(rest) {over_clause}, folder) IS NOT TRUE AS is_last",
        f"row_number() {over_clause} % {_RUN_LENGTH} != 0 AND octet_length(digest) <= {_DIGEST_LENGTH} AS has_room",
    ).selectExpr(
        "*",
        f"count_if((is_leaf AND follows_leaf AND has_room) IS NOT TRUE) {over_clause} AS run",
    )
    hash_inputs = collect_list(
        struct("rest", concat(basename("rest"), lit("/"), "digest").alias("text"))
    )
    runs = with_run_ids.groupBy("tree_id", "top", "run").agg(
        sort_array(hash_inputs).alias("leaves"),
        F.max("height").alias("height"),
        expr(
            "bool_and(is_leaf) AND bool_or(is_first) AND bool_or(is_last) AS fills_folder"
        ),
    )
    runs = runs.selectExpr(
        "*", "leaves[0].rest AS rest", "nullif(array_join(leaves.text, ''), '') AS text"
    )
    merged_leaf_digest = relative_to("text", concat(basename("rest"), lit("/")))
    runs = runs.withColumn(
        "digest",
        when(col("fills_folder"), sha2("text", 256)).otherwise(merged_leaf_digest),
    )
    sorted_runs = runs.sortWithinPartitions("tree_id", "top", "run")
    return sorted_runs.select(
        "tree_id", "top", "rest", "digest", "height", "fills_folder"
    )


class _Node:
    """A tree node whose children are hashed incrementally. All descendant paths start with `prefix`."""

    __slots__ = ("name", "prefix", "digest", "height", "children", "is_hashed_folder")

    def __init__(self, name: str, prefix: str):
        self.name = name
        self.prefix = prefix
        self.digest = None
        self.height = 0
        self.children = None
        self.is_hashed_folder = False

    def adopt(self, child: "_Node") -> None:
        """Add the next child to the hash. This makes the node a folder, regardless of the type in its own row."""
        self.children = self.children or hashlib.sha256()
        self.children.update(f"{child.name}/{child.digest}".encode())
        self.digest, self.height = None, max(self.height, child.height + 1)


def _hash_subtree(
    tree_id: int, root_path: str, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield digest rows for the subtree's folders and root. Only the current node and its ancestors stay in memory."""
    stack: list[_Node] = []
    for _, _, relative_path, digest, height, fills_folder in chain(rows, [(None,) * 6]):
        while stack and (
            relative_path is None or not relative_path.startswith(stack[-1].prefix)
        ):
            node = stack.pop()
            is_folder = node.is_hashed_folder or node.digest is None
            if node.digest is None:
                node.digest = (node.children or hashlib.sha256()).hexdigest()
            if is_folder or not stack:
                yield tree_id, root_path + node.prefix[
                    :-1
                ], node.digest, node.height, is_folder, not stack
            if stack:
                stack[-1].adopt(node)
        if relative_path is not None:
            prefix = stack[-1].prefix if stack else ""
            for name in relative_path.removeprefix(prefix).split("/")[
                : -1 if fills_folder else None
            ]:
                prefix += name + "/"
                stack.append(_Node(name, prefix))
            stack[-1].digest, stack[-1].height, stack[-1].is_hashed_folder = (
                digest,
                height + fills_folder,
                fills_folder,
            )


def _hash_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
    for (tree_id, root_path), subtree_rows in groupby(rows, itemgetter(0, 1)):
        yield from _hash_subtree(tree_id, root_path, subtree_rows)
