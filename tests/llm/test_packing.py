import struct
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_DOCS, read_parquet_rows
from tests.support import assert_rows_equal, make_dataframe, collect_rows
from treeledger.llm import packing, queries
from treeledger.llm.wordwise import get_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def wordwise(tokenizer):
    return packing._build_wordwise_encoder(tokenizer.to_str())


def expected_pieces(tokenizer, docs, capacity):
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, struct.pack(
                f"<{end - start}I", *token_ids[start:end]
            )


def validate_sequence_lengths(packed_df, capacity) -> list[int]:
    """Assert that each sequence fits the capacity with no gaps or overlaps, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 30), max_size=11))
def test_greedy_plan_maximizes_each_bin_fill_from_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for combination, num_bins in packing._plan_bins_greedily(
        Counter(lengths), 30, longest_first=False
    ):
        for _ in range(num_bins):
            subset_sums = {
                sum(subset)
                for size in range(remaining.total() + 1)
                for subset in combinations(remaining.elements(), size)
            }
            assert combination <= remaining and sum(combination.elements()) == max(
                total for total in subset_sums if total <= 30
            )
            remaining -= combination
    assert not remaining


def test_finds_optimal_packing_that_best_fit_decreasing_misses():
    assert (
        sum(
            num_bins
            for _, num_bins in packing.plan_bins(Counter([5, 4, 3, 3, 3, 2]), 10)
        )
        == 2
    )


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // length + length for length in range(1, 257)}
    plan = packing.plan_bins(histogram, 256)
    packed_counts = Counter()
    for combination, num_bins in plan:
        packed_counts.update(
            {length: count * num_bins for length, count in combination.items()}
        )
    assert packed_counts == histogram and len(plan) < 256 * 8


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*" \n\u00a0'sa.,!1é<", "  ", "<|endoftext|>"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_wordwise_tokenization_matches_full_text_tokenization(
    tokenizer, wordwise, texts
):
    token_ids, offsets = wordwise(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_packs_edge_case_rows_without_losing_tokens(spark, tokenizer):
    docs = [*EDGE_CASE_DOCS, (200, " a" * 63), (201, " a" * 64), (202, " a" * 127)]
    docs_df = make_dataframe(spark, f"{DOCS_SCHEMA}, length string, ids int", docs)
    packed_df = packing.pack_sequences(
        packing.tokenize_into_pieces(
            docs_df, get_tokenizer_path(queries.PACKING_TOKENIZER), 64
        ),
        64,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_pieces(tokenizer, docs, 64)
    )
    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert sorted(
        len(token_bytes) // 4 for token_bytes in sequences.values()
    ) == sorted(validate_sequence_lengths(packed_df, 64))
    for sequence_id, offset, token_bytes in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id].startswith(token_bytes, 4 * offset)


def test_handles_skewed_lengths_duplicate_rows_and_invalid_lengths(spark):
    rows = [(n % 500, 7 if n % 3 else 3, "x", "x", "x") for n in range(3000)] + [
        (0, None),
        (0, 0),
        (0, -1),
        (0, 18),
    ]
    pieces_df = make_dataframe(
        spark, "doc_id long, length int, offset string, rank string, row string", rows
    )
    packed_df = packing.pack_sequences(pieces_df, 17)
    assert (
        validate_sequence_lengths(packed_df.filter("sequence_id IS NOT NULL"), 17)
        == [17] * 1000
    )
    assert packed_df.filter("sequence_id IS NULL AND offset IS NULL").count() == 4
    assert_rows_equal(
        packing.pack_sequences(pieces_df.repartition(5), 17), collect_rows(packed_df)
    )


def test_empty_table(spark):
    assert queries.packing_layout(make_dataframe(spark, DOCS_SCHEMA)).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_into_pieces(
            make_dataframe(spark, DOCS_SCHEMA), get_tokenizer_path("word_bpe_49k.json")
        )


def test_query_uses_minimum_number_of_sequences(spark, sample, tokenizer):
    packed_df = queries.sequence_packing(spark, sample)
    pieces = expected_pieces(
        tokenizer, read_parquet_rows(sample, "documents", "doc_id", "text"), 2048
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, crc32(token_bytes)) for *piece, token_bytes in pieces],
    )
    sequence_lengths = validate_sequence_lengths(packed_df, 2048)
    assert len(sequence_lengths) == -(-sum(sequence_lengths) // 2048)
