"""Tokenize texts with a published byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from shelfcast.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex: byte-level BPE merges are only applied within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SLICE_BYTES = 8 << 20
_MAX_WORD_CHARACTERS = 50_000


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file.

    Defaults to the multilingual vocabulary in ``$TOKENIZER_DIR``. Only the driver needs the file.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = map(bytes.split, vocab_path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Tokenizer:
    """BPE tokenizer that encodes each distinct word in a batch only once.

    This is several times faster than encoding texts one by one. No token spans a space that
    follows a visible ASCII character, so splitting there does not change the token ids. A run of
    more than 50,000 characters without such a space is encoded in chunks of that length.
    """

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens={},
        )

    def _encode_word(self, word: str) -> list[int]:
        if len(word) <= _MAX_WORD_CHARACTERS:
            return self._encoding.encode_ordinary(word)
        starts = range(0, len(word), _MAX_WORD_CHARACTERS)
        return [
            token
            for i in starts
            for token in self._encode_word(word[i : i + _MAX_WORD_CHARACTERS])
        ]

    def _words(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.ListArray, np.ndarray, np.ndarray]]:
        """Yield (token ids per distinct word, dictionary indices, text offsets) for each batch."""
        for batch in arrays.iter_text_slices(texts, SLICE_BYTES):
            data, offsets = arrays.unpack_binary(batch)
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = (
                (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
            )
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            words = arrays.pack_binary(data, boundaries).dictionary_encode()
            distinct_words = (
                word.decode(errors="replace")
                for word in words.dictionary.to_numpy(False)
            )
            token_ids = pa.array(
                list(map(self._encode_word, distinct_words)), pa.list_(pa.int32())
            )
            yield token_ids, words.indices.to_numpy(), np.searchsorted(
                boundaries, offsets
            )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, or 0 for null texts."""
        counts = [np.empty(0, np.int64)]
        for token_ids, word_indices, offsets in self._words(texts):
            token_offsets = arrays.lengths_to_offsets(
                token_ids.value_lengths().to_numpy()[word_indices]
            )
            counts.append(np.diff(token_offsets[offsets]))
        return pa.array(np.concatenate(counts))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for token_ids, word_indices, offsets in self._words(texts):
            word_tokens = token_ids.take(word_indices)
            encoded.append(
                pa.ListArray.from_arrays(
                    word_tokens.offsets.take(offsets), word_tokens.values
                )
            )
        return pa.concat_arrays(encoded)
