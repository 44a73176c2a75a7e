"""Loading of pretrained tokenizer files, and word-level encoding that caches repeated words."""

from __future__ import annotations

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from prodrome.errors import InputError
from prodrome.llm.arrays import to_list_array, lengths_to_offsets
from prodrome.llm.texts import (
    TokenizedTexts,
    to_byte_buffer,
    to_python_list,
    from_bytes,
    is_in_byte_set,
)

ID_TYPE = np.dtype(np.int32)

# Possible final bytes of a UTF-8 whitespace character. The highest whitespace code point is U+3000.
_WHITESPACE_LAST_BYTES = bytes(
    {
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
)
_SPACES, _SIGNS = b" \n", b",.;:!?"
_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 256


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a driver-local tokenizer file from ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"give the path of a tokenizer file, or set TOKENIZER_DIR to a folder with {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class WordwiseEncoder(ABC):
    """An encoder that splits texts into words at boundaries no token spans, and encodes each distinct word once.

    Texts are split at the start of whitespace and between a letter and a punctuation mark, unless one of
    ``tokens`` contains that byte pair. Encoded words are kept in an LRU cache with a fixed byte limit,
    so only cache misses reach `encode_words`.
    """

    def __init__(self, tokens: Iterable[str]):
        self._cuts_between = np.zeros((256, 256), bool)
        self._cuts_between[:, list(_SPACES)] = True
        self._cuts_between[list(_WHITESPACE_LAST_BYTES)] = False
        self._cuts_between[
            np.ix_(list(string.ascii_letters.encode()), list(_SIGNS))
        ] = True
        for pair in {pair for token in tokens for pair in pairwise(token.encode())}:
            self._cuts_between[pair] = False
        self._known = pa.record_batch(
            dict.fromkeys(["word", "ids"], pa.array([], pa.large_binary()))
        )

    @abstractmethod
    def encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids of each word, as the raw bytes of an `ID_TYPE` array."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = self._cut(texts)
        data, offsets = to_byte_buffer(
            self._recall_or_encode(words.vocabulary).take(words.ids)
        )
        return to_list_array(
            data.view(ID_TYPE), offsets[words.offsets] // ID_TYPE.itemsize
        )

    def _recall_or_encode(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode distinct words, calling `encode_words` for cache misses, and mark them all as most recently used."""
        word_indices = pc.index_in(self._known["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        ids = pa.concat_arrays(
            [
                self._known["ids"].filter(word_indices.is_valid()),
                self.encode_words(words.take(misses)),
            ]
        )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(words))
        encoded = ids.take(order)

        self._known = self._known.filter(word_indices.is_null())
        self._known = pa.concat_batches(
            [pa.record_batch({"word": words, "ids": encoded}), self._known]
        )
        while self._known.nbytes > _CACHE_BYTES:
            self._known = self._known[: len(self._known) * 7 // 8]
        return encoded

    def _can_cut(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._cuts_between[data[positions - 1], data[positions]]

    def _cut(self, texts: pa.Array) -> TokenizedTexts:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(is_in_byte_set(data, _SPACES + _SIGNS))
        is_boundary[candidates] = self._can_cut(data, candidates)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return TokenizedTexts.of(
            from_bytes(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
        )


class ByteBpe(WordwiseEncoder):
    """A byte-level BPE tokenizer backed by the ``tokenizers`` library. It adds no special tokens."""

    def __init__(self, path: str | None = None):
        self._definition = read_vocabulary(path, "byte_bpe_50k.json").decode()
        definition = json.loads(self._definition)
        if not _is_plain_byte_level(definition):
            raise InputError(
                "the tokenizer must be byte-level, and must not normalise, pad or truncate"
            )
        super().__init__(
            token["content"] for token in definition.get("added_tokens", ())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token's text, indexed by token id."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode the words, concatenating those the tokenizer will split again to amortize per-call overhead."""
        data, offsets = to_byte_buffer(words)
        is_chunk_boundary = np.ones(len(offsets), bool)
        is_chunk_boundary[1:-1] = ~self._can_cut(data, offsets[1:-1])
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = to_python_list(from_bytes(data, offsets[is_chunk_boundary]))
        encoded = (
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids
            for text in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return from_bytes(ids.view(np.uint8), id_offsets * ID_TYPE.itemsize)


def _is_plain_byte_level(definition: dict) -> bool:
    """Check that the tokenizer preserves the input bytes exactly and splits with the standard byte-level regex."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            definition.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in definition.get("added_tokens", ())
        )
    )
