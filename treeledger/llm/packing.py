"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bins are planned on the length histogram, which has at most `capacity`
rows regardless of corpus size. Spark then ranks the pieces within each length and joins them to the planned placements.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from treeledger.llm.batches import (
    WorkerCachedCallable,
    bounded_slices,
    from_buffers,
    sizes_to_offsets,
)
from treeledger.llm.columns import AliasedTable, sanitize_text
from treeledger.llm.wordwise import ID_TYPE, CachedWordEncoder
from treeledger.session import get_max_parallelism
from treeledger.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048

_WORDS_PER_CALL = 256
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    separator: int = 0,
) -> DataFrame:
    """Tokenize `(doc_id, text)` into `(doc_id, piece, start, length, ids)`, with ids as little-endian 32-bit integers.

    `tokenizer_path` must point to a byte-level BPE in `tokenizers` format. The `separator` id is appended to every
    document, so null or empty text yields only that id. Only documents longer than `capacity` are split, and only their
    first piece can be shorter than `capacity`. Each row is a document, regardless of its id. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_plain_byte_level(Tokenizer.from_str(definition))
    encode = WorkerCachedCallable(
        docs.sparkSession, _build_wordwise_encoder, definition
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                token_ids, offsets = encode(batch["text"][row_slice])
                token_ids = np.insert(token_ids, offsets[1:], separator)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    token_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sequences(
    pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign rows to sequences by `length`, adding or replacing a zero-based `sequence_id` and a gapless `offset`.

    Every row is assigned once, including duplicates, and the result is independent of row order. Rows whose length is
    null or not between 1 and `capacity` get nulls. All columns are shuffled once, so pass only those needed.
    """
    spark = pieces_df.sparkSession
    aliased = AliasedTable(pieces_df)
    length = (
        when(aliased["length"].between(1, capacity), aliased["length"])
        .otherwise(0)
        .cast("long")
    )
    sort_key = xxhash64(to_json(struct(*aliased.names)))
    df = materialize(aliased.rows.withColumns({"length": length, "order": sort_key}))
    histogram = dict(df.filter("length > 0").groupBy("length").count().collect())
    placements = np.array(
        list(_iter_placements(histogram, capacity)), np.int64
    ).reshape(-1, len(_PLACEMENT_COLUMNS))
    placements_df = spark.createDataFrame(
        pa.table(dict(zip(_PLACEMENT_COLUMNS, placements.T)))
    )

    ranked_df = _rank_within_length(df)
    join_condition = (
        (ranked_df.length == placements_df.length)
        & (ranked_df.rank >= placements_df.first_rank)
        & (ranked_df.rank < placements_df.end_rank)
    )
    sequence_id = expr("first_sequence + (rank - first_rank) DIV copies")
    offset = (
        col("first_offset")
        + expr("(rank - first_rank) % copies") * placements_df.length
    )
    return aliased.restore(
        ranked_df.join(broadcast(placements_df), join_condition, "left"),
        sequence_id=sequence_id,
        offset=offset,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build training rows `(sequence_id, ids, doc_ids, offsets)` from packed pieces; `offsets` holds each piece's start."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    boundaries = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", token_ids, *boundaries)
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Return `(length combination, bin count)` pairs that cover every piece in the histogram.

    Greedily choosing the fullest bin can leave long pieces poorly packed. If that plan misses the lower bound, a second
    one seeds each bin with the longest remaining piece (Fleszar and Hindi, 2002). The plan with fewer bins is returned.
    """
    min_bins = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plan = list(_plan_bins_greedily(histogram, capacity, longest_first=False))
    if _count_bins(plan) == min_bins:
        return plan
    return min(
        plan,
        list(_plan_bins_greedily(histogram, capacity, longest_first=True)),
        key=_count_bins,
    )


def _count_bins(plan: list[tuple[Counter, int]]) -> int:
    return sum(num_bins for _, num_bins in plan)


def _plan_bins_greedily(
    histogram: Mapping[int, int], capacity: int, longest_first: bool
) -> Iterator[tuple[Counter, int]]:
    """Repeatedly find the combination with the least slack and fill as many bins with it as the remaining pieces allow.

    Each iteration leaves some length with fewer pieces than the combination needs and under half its previous count.
    This bounds the number of combinations at about `capacity * log2(capacity)`, regardless of the counts.
    """
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        if longest_first:
            max_length = next(iter(available))
            combination = Counter([max_length]) + _subset_sum(
                {**available, max_length: available[max_length] - 1},
                capacity - max_length,
            )
        else:
            combination = _subset_sum(available, capacity)
        num_bins = min(
            available[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            available[length] -= num_bins * copies
            if not available[length]:
                del available[length]
        yield combination, num_bins


def _subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the pieces with the largest total length within `capacity`. Bit n of the bitset marks sum n as reachable.

    Lengths are tried in descending order, which saves short pieces for the gaps that only they can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    remaining_sum = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if not (prev_reachable >> remaining_sum) & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def _iter_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_PLACEMENT_COLUMNS` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for combination, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, copies in combination.items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * copies, copies, sequence_id, offset
            next_rank[length] += num_bins * copies
            offset += length * copies
        sequence_id += num_bins


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length. Salting spreads common lengths across all tasks to avoid skew."""
    salted_df = df.withColumn(
        "salt", pmod("order", lit(get_max_parallelism(df.sparkSession)))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("earlier"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("order")) - 1
    )
    return salted_df.join(offsets_df, ["length", "salt"]).withColumn(
        "rank", col("earlier") + local_rank
    )


def _require_plain_byte_level(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not getattr(pre_tokenizer, "use_regex", False)
        or pre_tokenizer.add_prefix_space
    ):
        raise ValueError(
            "the tokenizer must be byte-level, with neither a normalizer nor a prefix space"
        )


def _build_wordwise_encoder(definition: str) -> CachedWordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoded = tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoded.ids, ID_TYPE).tobytes()
            byte_offsets = (
                np.searchsorted(encoded.word_ids, np.arange(len(word_batch) + 1))
                * ID_TYPE.itemsize
            )
            yield from (
                id_bytes[start:end] for start, end in pairwise(byte_offsets.tolist())
            )

    return CachedWordEncoder(encode_words)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(end, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": end - length,
        "length": length,
    }
    return pa.record_batch(
        {**columns, "ids": from_buffers(token_ids, sizes_to_offsets(length))}
    )
