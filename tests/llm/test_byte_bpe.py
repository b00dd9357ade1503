import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    get_executed_plan,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, make_dataframe
from treeledger.llm import queries
from treeledger.llm.byte_bpe import BacktrackingEncoder, ByteBpe, read_ranks
from treeledger.llm.wordwise import SPLIT_PATTERN, get_tokenizer_path


def build_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected(ranks):
    return build_reference_encoder(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return BacktrackingEncoder(ranks)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\u00a0\u2003\u3000\x85\x1f'stdlrea.,!<1é漢🙂«", max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_matches_tiktoken_on_arbitrary_text(encoder, expected, texts):
    assert encoder(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_matches_tiktoken_on_concatenated_tokens(encoder, expected, ranks):
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore").strip() for token in ranks]
    texts = ["".join(rng.choices(tokens, k=4)) for _ in range(5000)]
    assert encoder(pa.array(texts)).to_pylist() == list(map(expected, texts))


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_unreachable_vocab_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)]
    assert BacktrackingEncoder(ranks)(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("unit", ["a", "=", "ab", "漢"])
def test_encoding_scales_linearly_with_word_length(ranks, unit):
    encoder = BacktrackingEncoder(ranks)

    def count_comparisons(repeats: int) -> int:
        encoder._compatible.cache_clear()
        encoder(pa.array([unit * repeats]))
        return sum(encoder._compatible.cache_info()[:2])

    assert count_comparisons(50_001) < 11 * count_comparisons(5001)


def test_edge_case_rows_round_trip_without_shuffle(spark, ranks, expected):
    codec = ByteBpe(spark, ranks)
    encoded_df = make_dataframe(
        spark, f"{DOCS_SCHEMA}, ids string", EDGE_CASE_DOCS
    ).withColumn("ids", codec.encode("text"))
    result_df = encoded_df.select("doc_id", "ids", codec.decode("ids"))
    assert_rows_equal(
        result_df,
        [
            (doc_id, expected(text or ""), (text or "").encode())
            for doc_id, text in EDGE_CASE_DOCS
        ],
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert (
        make_dataframe(spark, DOCS_SCHEMA)
        .select(codec.decode(codec.encode("text")))
        .collect()
        == []
    )


def test_null_and_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [], [ranks[b"a"]], [ranks[b"a"], None], [-1], [10**6]]
    ids_df = spark.createDataFrame(zip(token_id_lists), "ids array<int>").coalesce(1)
    decoded_df = ids_df.select(ByteBpe(spark, ranks).decode("ids"))
    assert [row[0] for row in decoded_df.collect()] == [
        None,
        b"",
        b"a",
        None,
        None,
        None,
    ]


def test_rejects_vocab_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe(spark, {b"a": 0})


def test_token_round_trip_query(spark, sample, expected):
    def compute_count_and_digests(text: str) -> tuple:
        ids = expected(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    docs = read_parquet_rows(sample, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.token_round_trip(spark, sample),
        [(doc_id, *compute_count_and_digests(text)) for doc_id, text in docs],
    )
