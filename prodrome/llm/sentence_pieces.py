"""Encode and decode text with a SentencePiece BPE model.

`MergeRules` merges each word's characters into pieces in score order. Out-of-vocabulary
characters fall back to their UTF-8 bytes.

The ``sentencepiece`` library loads the model and normalises the text. It also serves as the
reference implementation for validating each encoded and decoded Arrow batch.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from prodrome.errors import InputError
from prodrome.llm.arrays import to_struct_array, from_list_array
from prodrome.llm.documents import with_struct_fields
from prodrome.llm.merges import MergeRules
from prodrome.llm.texts import (
    WorkerCachedBroadcast,
    to_byte_buffer,
    to_python_list,
    from_bytes,
    apply_text_udf,
)
from prodrome.llm.vocabularies import WordwiseEncoder, read_vocabulary

_SPACE_MARK = "▁"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec(WordwiseEncoder):
    """Codec for a whitespace-preserving BPE model with byte fallback.

    The model's whitespace marker is represented internally as a plain space.
    """

    def __init__(self, path: str | None = None):
        self._model = read_vocabulary(path, "piece_bpe_32k.model")
        model = SentencePieceProcessor(model_proto=self._model)
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if (
            not all(map(model.is_byte, self._byte_ids))
            or model.decode(model.encode("  a  ")) != "  a  "
        ):
            raise InputError(
                "the SentencePiece model must have byte fallback and keep white space"
            )

        pieces = [
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(len(model))
        ]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self._ids = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._rules = MergeRules(
            {piece: -model.get_score(piece_id) for piece, piece_id in self._ids.items()}
        )
        self._spellings = pa.array(
            [_piece_to_bytes(model, i, piece) for i, piece in enumerate(pieces)],
            pa.large_binary(),
        )
        adds_prefix_space = model.normalize("a").startswith(_SPACE_MARK)
        self._opens_with_added_space = np.array(
            [adds_prefix_space and piece.startswith(" ") for piece in pieces]
        )
        super().__init__(self._ids)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        symbols = self._rules.apply(words)
        encoded_symbols = pa.array(
            map(self._encode_symbol, to_python_list(symbols.vocabulary)),
            pa.large_binary(),
        )
        data, offsets = to_byte_buffer(encoded_symbols.take(symbols.ids))
        return from_bytes(data, offsets[symbols.offsets])

    def _encode_symbol(self, symbol: bytes) -> bytes:
        piece_id = self._ids.get(symbol.decode())
        return array(
            "i",
            (
                [self._byte_ids[byte] for byte in symbol]
                if piece_id is None
                else [piece_id]
            ),
        ).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs, without BOS or EOS tokens."""
        normalised = [
            self._library.normalize(text).replace(_SPACE_MARK, " ")
            for text in to_python_list(texts)
        ]
        return super().encode(pa.array(normalised, pa.large_string()))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs. Each byte piece outside a valid UTF-8 sequence becomes U+FFFD."""
        ids, offsets = from_list_array(id_lists)
        data, piece_offsets = to_byte_buffer(self._spellings.take(ids))
        text_offsets = piece_offsets[offsets]
        first_nonempty_indices = (
            np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        )
        # Control tokens decode to nothing, but a multi-byte character cannot span one.
        boundaries = np.union1d(
            text_offsets, piece_offsets[1:][np.diff(piece_offsets) == 0]
        )
        segments = list(map(_decode_utf8, to_python_list(from_bytes(data, boundaries))))
        texts = []
        for (start, stop), first in zip(
            pairwise(np.searchsorted(boundaries, text_offsets)), first_nonempty_indices
        ):
            text = "".join(segments[start:stop])
            texts.append(
                text[1:] if text and self._opens_with_added_space[ids[first]] else text
            )
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array, check: bool) -> pa.StructArray:
        """Encode and decode a batch. If ``check`` is set, validate both results against ``sentencepiece``."""
        ids = self.encode(texts)
        decoded = self.decode(ids)
        if check:
            self._confirm(
                to_python_list(texts), to_python_list(ids), to_python_list(decoded)
            )
        return to_struct_array(
            ids=ids, n_tokens=ids.value_lengths().cast(pa.int64()), decoded=decoded
        )

    def _confirm(
        self, texts: list[str], id_lists: list[np.ndarray], decoded_texts: list[str]
    ) -> None:
        expected_ids = self._library.encode_as_numpy(texts, num_threads=1)
        expected_texts = self._library.decode(expected_ids, num_threads=1)
        for row, text in enumerate(texts):
            if (
                not np.array_equal(id_lists[row], expected_ids[row])
                or decoded_texts[row] != expected_texts[row]
            ):
                raise RuntimeError(
                    f"sentencepiece differs on the text that begins {text[:80]!r}; is the model BPE?"
                )


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int, piece: str) -> bytes:
    if model.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    return (
        model.decode([piece_id])
        if model.is_control(piece_id) or model.is_unknown(piece_id)
        else piece
    ).encode()


def _decode_utf8(spelled: bytes) -> str:
    try:
        return spelled.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", spelled.decode(errors="surrogateescape"))


def encode_and_decode(
    documents: DataFrame, model_path: str | None = None, check: bool = True
) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``decoded`` (the text decoded from the IDs). Requires no shuffle.

    A null or empty text has no IDs and decodes to an empty string. Enabling ``check`` roughly
    triples the cost and fails the job on any mismatch with the ``sentencepiece`` library.
    """
    round_trip = partial(PieceCodec(model_path).round_trip, check=check)
    schema = "ids array<int>, n_tokens long, decoded string"
    return with_struct_fields(
        documents, apply_text_udf(documents.sparkSession, round_trip, schema)
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` column. Null lists and null IDs produce no text."""
    codec = WorkerCachedBroadcast(df.sparkSession, PieceCodec(model_path))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return df.withColumn(
        "decoded", F.arrow_udf(decode_batch, "string")(F.array_compact("ids"))
    )
