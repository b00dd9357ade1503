"""Batch tokenization that encodes each distinct word only once.

Byte-level BPE never merges across `SPLIT_PATTERN` matches, so text can be split at any guaranteed match boundary.
"""

import os
from collections.abc import Callable, Iterable
from string import ascii_letters

import numpy as np
import pyarrow as pa

from treeledger.llm.batches import from_buffers, to_buffers

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 150_000_000
_ENTRY_BYTES = 150

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_WORD_END = np.isin(np.arange(256), list(b".,;:!?\n"))
# Exclude bytes that can start UTF-8 whitespace, and the "<" that starts a special token.
_IS_WORD_START = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's offset into that array."""
    data, offsets = to_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    space_indices = space_indices[
        _IS_WORD_START[data[space_indices + 1]] & ~is_boundary[space_indices + 1]
    ]
    delimiter_indices = np.flatnonzero(_IS_WORD_END[data[1:]]) + 1
    is_boundary[space_indices] = is_boundary[
        delimiter_indices[_IS_LETTER[data[delimiter_indices - 1]]]
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_buffers(data, word_offsets), np.searchsorted(word_offsets, offsets)


class CachedWordEncoder:
    """Encodes texts using a function that maps words to packed token ids, caching recent words."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}
        self._held_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and per-text offsets."""
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        encoded_words = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, offsets = to_buffers(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        return data.view(ID_TYPE), offsets[text_offsets] // ID_TYPE.itemsize

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if self._held_bytes > _CACHE_BYTES:
            self._known, self._held_bytes = {}, 0
        encoded_words = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded_words) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_words([words[i].decode() for i in cache_misses]),
            strict=True,
        ):
            encoded_words[i] = self._known[words[i]] = ids
            self._held_bytes += _ENTRY_BYTES + len(words[i]) + len(ids)
        return encoded_words
