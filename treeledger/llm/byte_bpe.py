"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that running BPE on
the pair's bytes alone yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The encoder therefore never runs merges over a text: it greedily takes the longest token at each position and
backtracks to shorter ones until all adjacent pairs are compatible.
"""

import struct
from base64 import b64decode
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from treeledger.llm.batches import (
    WorkerCachedCallable,
    from_buffers,
    map_slices,
    sizes_to_offsets,
    to_buffers,
)
from treeledger.llm.columns import sanitize_text
from treeledger.llm.wordwise import SPLIT_PATTERN, CachedWordEncoder

_REMEMBERED_PAIRS = 2**18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


class ByteBpe:
    """Column functions for BPE encoding and decoding, using each token's rank in the vocabulary as its id.

    Only the vocabulary is broadcast, and no shuffle is needed. There are no special tokens.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._encoder = WorkerCachedCallable(spark, BacktrackingEncoder, dict(ranks))
        self._decoder = WorkerCachedCallable(spark, _Decoder, dict(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as an array of token ids. Null or empty text yields an empty array."""
        return map_slices(sanitize_text(text), self._encoder, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        return map_slices(ids, self._decoder, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token `ids` and their `decoded` bytes, using one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decoder(ids)], ["ids", "decoded"]
            )

        return map_slices(
            sanitize_text(text),
            encode_and_decode,
            "struct<ids: array<int>, decoded: binary>",
        )


class BacktrackingEncoder:
    """Encoder for Arrow string arrays. Bytes are stored as Latin-1 characters because the automaton needs strings."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        # On reversed input, the automaton reports the tokens that start at each position, longest first.
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_REMEMBERED_PAIRS)(self._stay_apart)
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._wordwise = CachedWordEncoder(lambda words: map(self._encode_word, words))

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._wordwise(texts)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.astype(np.int32)
        )

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:size]
                for size in range(len(token) - 1, 0, -1)
                if token[:size] in self._ranks
            ),
            "",
        )

    def _encode_word(self, word: str) -> bytes:
        tokens = []
        for piece in self._pieces(word):
            piece = piece.encode().decode("latin-1")
            tokens += [piece] if piece in self._ranks else self._backtrack(piece)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.get, tokens))

    def _backtrack(self, piece: str) -> list[str]:
        """Tokenize a piece. Only one compatible sequence reaches any position, so dead ends are never revisited."""
        longest_matches = [""] * len(piece)
        for reverse_pos, token in self._automaton.iter(piece[::-1]):
            if not longest_matches[~reverse_pos]:
                longest_matches[~reverse_pos] = token
        tokens = [""]
        dead_ends = set()
        pos = 0
        token = longest_matches[0]
        while True:
            if not token:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= len(token)
            elif pos + len(token) not in dead_ends and self._compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                pos += len(token)
                if pos == len(piece):
                    return tokens[1:]
                token = longest_matches[pos]
                continue
            token = self._shorter[token]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE on two tokens' bytes yields the same two tokens. `left` is empty at a piece's start."""
        parts = list(left + right)
        ranks = [
            self._ranks.get(first + second, inf) for first, second in pairwise(parts)
        ]
        while (min_rank := min(ranks, default=inf)) < inf:
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            del ranks[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(ranks))):
                ranks[i] = self._ranks.get(parts[i] + parts[i + 1], inf)
        return parts == ([left, right] if left else [right])


class _Decoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._ids = pa.array(list(ranks.values()), pa.int64())
        self._tokens = pa.array(list(ranks), pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        id_offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = self._tokens.take(
            pc.index_in(id_lists.flatten().cast(pa.int64()), self._ids)
        )
        num_unknown = np.diff(
            np.searchsorted(np.flatnonzero(tokens.is_null()), id_offsets)
        )
        data, offsets = to_buffers(tokens.fill_null(b""))
        return pc.if_else(
            pc.and_(id_lists.is_valid(), num_unknown == 0),
            from_buffers(data, offsets[id_offsets]),
            None,
        )
