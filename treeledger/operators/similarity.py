"""Find near-duplicate folders with an exact set similarity join.

Identical file sets are deduplicated first. The distinct sets are matched by prefix filtering (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008): with each set's files ordered rarest first, two
similar sets must share a file in their prefixes. Very common files therefore generate no candidate pairs.
"""

from fractions import Fraction
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from treeledger.functions.entries import is_file
from treeledger.functions.paths import basename, parent
from treeledger.operators.ordering import position, with_window_columns
from treeledger.operators.skew import (
    SIGNATURE_COLUMNS,
    blocked_join,
    join_aggregate,
    set_signature,
)
from treeledger.session import get_max_parallelism
from treeledger.sources.scratch import materialize

_FILE = ["name", "bytes"]
BUCKET_FILES = 4096


def find_similar_directories(
    entries: DataFrame, threshold: float = 0.7, min_files: int = 5
) -> DataFrame:
    """Return folder pairs whose sets of direct `(name, bytes)` files meet the Jaccard similarity threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    files = entries.filter(is_file() & col("path").contains("/")).select(
        "tree_id",
        parent("path").alias("directory"),
        basename("path").alias("name"),
        "bytes",
    )
    folders = materialize(_assign_set_ids(files, min_files))
    representatives = folders.filter("stands_in").select(
        "folder.*", "set_id", "set_size"
    )
    shared_files = materialize(
        _find_shared_files(
            files.join(representatives, ["tree_id", "directory"]).drop(
                "tree_id", "directory"
            )
        )
    )

    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(shared_files, min_jaccard), shared_files, min_jaccard
    )
    identical_pairs = folders.filter("stands_in AND copies > 1").selectExpr(
        "set_id", "set_id", "set_size", "1D"
    )
    return _expand_to_folder_pairs(similar_pairs.union(identical_pairs), folders)


def _assign_set_ids(files: DataFrame, min_files: int) -> DataFrame:
    """Return each folder with its set ID, the number of folders with that set, and whether it is the representative."""
    folders = (
        files.groupBy("tree_id", "directory")
        .agg(*set_signature(*_FILE))
        .filter(col("set_size") >= min_files)
        .select(
            struct("tree_id", "directory").alias("folder"),
            struct(*SIGNATURE_COLUMNS).alias("set_id"),
            "set_size",
        )
    )
    sets = folders.groupBy("set_id").agg(
        count("*").alias("copies"), F.min("folder").alias("first")
    )
    return join_aggregate(folders, sets, "set_id").selectExpr(
        *folders.columns, "copies", "folder = first AS stands_in"
    )


def _find_shared_files(set_members: DataFrame) -> DataFrame:
    """Keep the files that occur in more than one set, adding the number of sets as `holders`."""
    file_frequencies = (
        set_members.groupBy(_FILE)
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    return join_aggregate(set_members, file_frequencies, _FILE)


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, min_jaccard: Fraction
) -> Column:
    return (
        overlap * min_jaccard.denominator
        >= (size_a + size_b - overlap) * min_jaccard.numerator
    )


def _generate_candidate_pairs(
    shared_files: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the set pairs that share a prefix file and whose maximum possible overlap meets the threshold."""
    # Ranking by descending frequency gives the suffix length at each file in rarest-first order.
    ranked = with_window_columns(
        shared_files, ["set_id"], [desc("holders"), *_FILE], remaining=position()
    )
    remaining = col("remaining")
    size = col("set_size")
    # Set IDs sort by set size first. The smaller set of a pair has the shorter prefix.
    short_prefixes = ranked.filter(
        _meets_jaccard_threshold(remaining, size, size, min_jaccard)
    )
    long_prefixes = ranked.filter(
        _meets_jaccard_threshold(remaining, remaining, size, min_jaccard)
    )
    pairs = blocked_join(
        short_prefixes.selectExpr(
            *_FILE, "holders", "set_id AS set_a", "remaining AS remaining_a"
        ),
        long_prefixes.selectExpr(
            *_FILE, "holders", "set_id AS set_b", "remaining AS remaining_b"
        ),
        _FILE,
        size="holders",
        spread_by="set_a",
    ).filter("set_a < set_b")
    max_overlap = least("remaining_a", "remaining_b")
    is_candidate = _meets_jaccard_threshold(
        max_overlap, col("set_a.set_size"), col("set_b.set_size"), min_jaccard
    )
    return pairs.filter(is_candidate).select("set_a", "set_b").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, shared_files: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Compute each candidate pair's exact overlap and keep the pairs that meet the threshold.

    File arrays are intersected once per hash bucket of the larger set. Bucket counts are powers of two, so each
    bucket of the larger set maps to exactly one bucket of the smaller. Pairs are partitioned into a square grid of
    tiles, and an array is shuffled once to each tile that needs it, regardless of how many pairs use it.
    """
    grid_size = isqrt(get_max_parallelism(shared_files.sparkSession) - 1) + 1
    size_a = col("set_a.set_size")
    size_b = col("set_b.set_size")
    overlap = col("shared_files")
    tile = pmod(F.hash("set_a"), lit(grid_size)) * grid_size + pmod(
        F.hash("set_b"), lit(grid_size)
    )
    pairs = candidates.withColumn(
        "bucket_b", explode(sequence(lit(0), _buckets(size_b) - 1))
    )
    pairs = materialize(
        pairs.withColumns(
            {"bucket_a": col("bucket_b") % _buckets(size_a), "tile": tile}
        )
    )

    bucket = pmod(xxhash64(*_FILE), _buckets(col("set_size"))).alias("bucket")
    file_arrays = shared_files.groupBy("set_id", bucket).agg(
        collect_list(concat_ws("/", *_FILE)).alias("files")
    )
    required_buckets = pairs.selectExpr(
        "stack(2, set_a, bucket_a, set_b, bucket_b) AS (set_id, bucket)", "tile"
    ).distinct()
    file_arrays = required_buckets.join(
        file_arrays, ["set_id", "bucket"]
    ).repartitionById(grid_size * grid_size, "tile")
    pairs = pairs.repartitionById(grid_size * grid_size, "tile")
    for side in "ab":
        join_keys = [f"set_{side}", f"bucket_{side}", "tile"]
        pairs = pairs.join(file_arrays.toDF(*join_keys, f"files_{side}"), join_keys)
    return (
        pairs.groupBy("set_a", "set_b", "tile")
        .agg(F.sum(F.size(array_intersect("files_a", "files_b"))).alias("shared_files"))
        .filter(_meets_jaccard_threshold(overlap, size_a, size_b, min_jaccard))
        .select(
            "set_a",
            "set_b",
            overlap,
            (overlap / (size_a + size_b - overlap)).alias("jaccard"),
        )
    )


def _buckets(set_size: Column) -> Column:
    return F.pow(2, ceil(log2(ceil(set_size / BUCKET_FILES)))).cast("long")


def _expand_to_folder_pairs(set_pairs: DataFrame, folders: DataFrame) -> DataFrame:
    """Expand set pairs into the corresponding folder pairs. No further similarity filtering is needed."""
    folder_counts = folders.filter("stands_in").select("set_id", "copies")
    for side in "ab":
        set_pairs = join_aggregate(
            set_pairs,
            folder_counts.toDF(f"set_{side}", f"copies_{side}"),
            f"set_{side}",
        )
    folders_a = folders.selectExpr(
        "set_id AS set_a", "folder AS one", "copies AS copies_a"
    )
    pairs_with_folder_a = blocked_join(
        folders_a, set_pairs, ["set_a"], size="copies_a", spread_by="one"
    )
    folders_b = folders.selectExpr(
        "set_id AS set_b", "folder AS other", "copies AS copies_b"
    )
    return (
        blocked_join(
            folders_b,
            pairs_with_folder_a,
            ["set_b"],
            size="copies_b",
            spread_by="other",
        )
        .filter("set_a != set_b OR one < other")
        .selectExpr(
            "least(one, other) AS a",
            "greatest(one, other) AS b",
            "shared_files",
            "jaccard",
        )
        .select("a.*", "b.*", "shared_files", "jaccard")
        .toDF(
            "tree_a", "directory_a", "tree_b", "directory_b", "shared_files", "jaccard"
        )
    )
