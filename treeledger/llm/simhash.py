"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) and pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance d, their distances to any pivot differ by at
most d. A table of distances to many pivots can therefore prune pairs that differ by more than d in any column, and exact
distances are computed only for the remaining candidates.

The table for a full corpus would not fit in one task. Distinct fingerprints are assigned to bounded buckets by blocks of
bits, so that any two within distance d share a bucket (Manku et al., 2007), and each task builds its own part of the table.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations, count, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from treeledger.llm.batches import map_slices
from treeledger.llm.columns import AliasedTable, document_key, sanitize_text
from treeledger.operators.components import connected_components
from treeledger.operators.skew import salt_hot_keys_and_join
from treeledger.sources.scratch import materialize

_ALL_BITS = 2**64 - 1
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
# Searching a bucket of this many rows costs about as much as shuffling it.
_SMALL_BUCKET_ROWS = 64


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the full text's 64-bit SimHash as a long, setting the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `shingle_words` words forms
    a single shingle. A null text or a text without words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_slices(sanitize_text(text), fingerprint_batch, "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near duplicates, returning `(doc_id, fingerprint, component_id)` for each `(doc_id, text)` row.

    Fingerprints within `max_distance` bits are connected, including those of null and empty texts. `component_id` is
    the minimum ID in the connected component, and is null only if all its IDs are null. Every row is returned, even
    with a duplicate or null ID. Other columns are ignored.
    """
    fingerprints, nodes, components = _build_fingerprint_components(
        docs, shingle_words, max_distance
    )
    # Singleton groups need no row in the lookup table.
    duplicate_nodes = nodes.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    representatives = materialize(
        duplicate_nodes.select(
            "fingerprint", coalesce("component", "node")["key"].alias("leader")
        )
    )
    joined = salt_hot_keys_and_join(
        fingerprints.select("key.doc_id", "fingerprint"),
        representatives,
        ["fingerprint"],
        "doc_id",
        "left",
    )
    return joined.select(
        "doc_id",
        "fingerprint",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def dedup_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the minimum ID from each of the `near_duplicate_groups`, with all columns unchanged."""
    _, nodes, components = _build_fingerprint_components(
        docs, shingle_words, max_distance
    )
    representatives = nodes.join(components, "node", "left_anti").select("node.key")
    aliased = AliasedTable(docs)
    tiebreaker = to_json(
        struct(
            *(
                alias
                for alias, name in zip(aliased.names, docs.columns)
                if name != "text"
            )
        )
    )
    # Match the key types exactly so the join reuses the window's shuffle of the texts.
    key = document_key(aliased["doc_id"], aliased["text"]).cast(
        representatives.schema["key"].dataType
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduped = (
        aliased.rows.withColumn("key", key)
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return aliased.restore(deduped.join(representatives, "key"))


def _build_fingerprint_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return fingerprints `(key, fingerprint)`, nodes `(fingerprint, node, copies)` and components `(node, component)`.

    Identical fingerprints collapse into one node before the search. Representative nodes have no row in the components.
    """
    key = document_key("doc_id", "text").alias("key")
    fingerprints = materialize(
        docs.select(key, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    node_id = F.min(struct(isnull("key.doc_id").alias("without_id"), "key")).alias(
        "node"
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(node_id, F.count("*").alias("copies"))
    )
    return (
        fingerprints,
        nodes,
        connected_components(find_spanning_edges(nodes.drop("copies"), max_distance)),
    )


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, n_pivots: int = 32, bucket_rows: int = 4096
) -> DataFrame:
    """Return edges `(a, b)` that form the same connected components as all fingerprint pairs within `max_distance`.

    `nodes` must have distinct fingerprints, each with a `node` of any orderable type. A bucket yields at most one edge
    per row, however many of its pairs are close. `n_pivots` and `bucket_rows` affect performance but not the components.
    """
    pivots = np.random.default_rng(0).integers(
        _ALL_BITS, size=n_pivots, dtype=np.uint64
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, bucket_ids in _rebatch_by_bucket(batches):
            fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
            roots = _label_connected_components(
                len(table),
                *find_close_pairs(fingerprints, bucket_ids, pivots, max_distance),
            )
            non_roots = np.flatnonzero(roots != np.arange(len(table)))
            yield from pa.table(
                {
                    "a": table["node"].take(non_roots),
                    "b": table["node"].take(roots[non_roots]),
                }
            ).to_batches()

    bucketed = _assign_bounded_buckets(
        nodes, max_distance, max(bucket_rows, 2**max_distance)
    )
    sorted_df = bucketed.repartition("mask", "bits").sortWithinPartitions(
        "mask", "bits", "node"
    )
    node_type = nodes.schema["node"].dataType.simpleString()
    return sorted_df.mapInArrow(find_partition_edges, f"a {node_type}, b {node_type}")


def find_close_pairs(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return a `(2, n)` index array of all fingerprint pairs that share a bucket and are within `max_distance`.

    Rows are sorted by bucket and distance to the first pivot, so each forward scan stops once that key rules out a match.
    """
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    sort_keys = bucket_ids * 256 + distances[:, 0]
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    distances = distances[order]
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)
    active = np.arange(len(fingerprints))
    pairs = [np.empty((2, 0), np.intp)]
    for offset in count(1):
        active = active[sort_keys[active + offset] - sort_keys[active] <= max_distance]
        if not len(active):
            return order[np.hstack(pairs)]
        candidates = active[
            np.abs(distances[active] - distances[active + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        pairs.append(np.array([matches, matches + offset]))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_bounded_buckets(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Replicate nodes into `(mask, bits)` buckets of at most `bucket_rows` rows, so every close pair shares a bucket.

    Oversized buckets, such as those with many near duplicates, are split again on the bits outside their mask. This
    terminates, at the latest, when too few bits remain to distinguish more than `bucket_rows` fingerprints.
    """
    masks = _initial_masks(nodes.count(), max_distance)
    pending = _explode_to_finer_masks(
        nodes.withColumn("mask", lit(0).cast("long")), {0: masks}
    )
    finalized = []
    while True:
        bucket_sizes = pending.groupBy("mask", "bits").count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > bucket_rows).drop("count")
        )
        # Safe to collect: the possible masks depend on the parameters and the split depth, not on the data.
        masks = [
            row.mask & _ALL_BITS
            for row in oversized.select("mask").distinct().collect()
        ]
        if not masks:
            return reduce(DataFrame.unionByName, finalized, pending)
        finalized.append(
            salt_hot_keys_and_join(
                pending, oversized, ["mask", "bits"], "fingerprint", "left_anti"
            )
        )
        finer_masks = {
            mask: [mask | block for block in _parts(_ALL_BITS ^ mask, max_distance + 1)]
            for mask in masks
        }
        pending = salt_hot_keys_and_join(
            pending, oversized, ["mask", "bits"], "fingerprint", "left_semi"
        )
        pending = materialize(_explode_to_finer_masks(pending, finer_masks).distinct())


def _initial_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return every mask that omits `max_distance` bit blocks. Larger inputs use more blocks to keep buckets small."""

    def estimate_cost(n_blocks: int) -> float:
        bucket_rows = n_fingerprints / 2 ** (64 * (n_blocks - max_distance) / n_blocks)
        return comb(n_blocks, max_distance) * (1 + bucket_rows / _SMALL_BUCKET_ROWS)

    n_blocks = min(range(max_distance + 1, max_distance + 5), key=estimate_cost)
    return [
        sum(blocks)
        for blocks in combinations(_parts(_ALL_BITS, n_blocks), n_blocks - max_distance)
    ]


def _parts(mask: int, n_blocks: int) -> list[int]:
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [sum(bits[offset::n_blocks]) for offset in range(n_blocks)]


def _explode_to_finer_masks(
    df: DataFrame, finer_masks: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Explode each row into one row per replacement mask and compute its masked `bits`."""

    def to_signed_long(mask: int) -> Column:
        return lit(mask - (mask >> 63 << 64)).cast("long")

    replacements = array(
        *(array(*map(to_signed_long, masks)) for masks in finer_masks.values())
    )
    df = df.withColumn(
        "mask",
        explode(
            map_from_arrays(array(*map(to_signed_long, finer_masks)), replacements)[
                df.mask
            ]
        ),
    )
    return df.withColumn("bits", expr("fingerprint & mask"))


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign sorted batches to bucket boundaries, yielding each table with the local bucket ID of every row."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        masks = table["mask"].to_numpy()
        bits = table["bits"].to_numpy()
        bucket_ids = np.cumsum(
            np.append(False, (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1]))
        )
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        buffered = table[last_bucket_start:].to_batches()
        yield table[:last_bucket_start], bucket_ids[:last_bucket_start]
    if buffered:
        table = pa.Table.from_batches(buffered)
        yield table, np.zeros(len(table), np.int64)


def _label_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum index in its connected component, given the edges `(left, right)`."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
