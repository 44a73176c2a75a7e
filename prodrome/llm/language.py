"""Language identification with unigram models, marginalising over segmentations.

All languages share one published vocabulary of byte pieces, and each has its own probability for
every piece. A text's likelihood is the sum over all segmentations of its words into pieces, computed
with the forward algorithm. The probabilities are fitted by expectation maximisation (EM).

Words are runs of lower-case letters, each prefixed with a space.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.errors import InputError
from prodrome.llm.arrays import (
    to_struct_array,
    bounded_slices,
    segment_ids,
    segment_sums,
)
from prodrome.llm.documents import with_struct_fields
from prodrome.llm.lattice import Lattice, PieceTrie
from prodrome.llm.texts import (
    BATCH_BYTES,
    NOT_ALPHANUMERIC,
    WorkerCachedBroadcast,
    TokenizedTexts,
    to_byte_buffer,
    byte_lengths,
    normalize_texts,
    from_bytes,
    apply_text_udf,
    text_blocks,
    sanitized_text,
)
from prodrome.llm.vocabularies import read_vocabulary
from prodrome.storage import materialize, short_lived_scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "lang_pred string, score double"
_NOT_LETTERS = NOT_ALPHANUMERIC + string.digits.encode()
# Fraction of each language's probability mass that is distributed uniformly over all pieces.
_SMOOTHING = 1e-3
# Size limits per lattice: input bytes, and input bytes times the number of languages.
_LATTICE_BYTES = 2**18
_LATTICE_CELLS = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted languages, their log priors, and log probabilities of shape (pieces, languages)."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods of shape (texts, languages), scoring each distinct word in the batch once."""
        words = _words(texts)
        word_scores = np.empty((len(self.languages), len(words.vocabulary)))
        lattice_bytes = min(_LATTICE_BYTES, _LATTICE_CELLS // len(self.languages))
        for chunk in bounded_slices(byte_lengths(words.vocabulary), lattice_bytes):
            word_scores[:, chunk] = (
                Lattice(words.vocabulary[chunk], self.trie)
                .log_likelihoods(self.log_probabilities)
                .T
            )
        return np.column_stack(
            [
                segment_sums(lang_scores[words.ids], words.offsets)
                for lang_scores in word_scores
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            log_joint = self.log_likelihoods(texts)[has_letters] + self.log_priors
            best_idx[has_letters] = log_joint.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score=score,
        )


def train_language_model(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    documents_per_language: int = 10_000,
    n_iterations: int = 4,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows whose ``lang`` is null.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many
    documents by a hash of id and text. Word counts are computed once, and each EM iteration is a
    Spark job over them. The vocabulary is a tiktoken rank file. To bound the model size, more than
    `MAX_LANGUAGES` labels raise `InputError`.
    """
    ranks = read_vocabulary(vocabulary_path, "byte_bpe_multi_50k.tiktoken")
    trie = PieceTrie([base64.b64decode(line.split()[0]) for line in ranks.splitlines()])
    labelled = documents.filter(F.col("lang").isNotNull())
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")

    log_probabilities = np.full(
        (trie.n_pieces, len(doc_counts)), -np.log(trie.n_pieces)
    )
    if doc_counts:
        lang_id = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
            "int"
        )
        sample_bucket = F.pmod(
            F.xxhash64("doc_id", "text"),
            F.get(F.lit(list(doc_counts.values())), lang_id),
        )
        sample = labelled.filter(sample_bucket < documents_per_language)
        with short_lived_scratch(documents.sparkSession):
            word_counts = _word_counts(
                sample.select(lang_id.alias("language"), sanitized_text().alias("text"))
            )
            for _ in range(n_iterations):
                piece_counts = _expected_counts(word_counts, trie, log_probabilities)
                frequencies = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
                log_probabilities = np.log(
                    (1 - _SMOOTHING) * frequencies + _SMOOTHING / trie.n_pieces
                )
    n_documents = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        trie,
        tuple(doc_counts),
        np.log(n_documents / n_documents.sum()),
        log_probabilities,
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the text. Requires no shuffle.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by language label in ascending order.
    """
    return with_struct_fields(
        documents,
        apply_text_udf(documents.sparkSession, model.predict, _PREDICTION_SCHEMA),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. No columns are added or changed.
    """
    prediction = apply_text_udf(
        documents.sparkSession, model.predict, _PREDICTION_SCHEMA
    )
    allowed_languages = model.languages if languages is None else languages
    return documents.filter(
        prediction["lang_pred"].isin(list(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.split(normalize_texts(texts), _NOT_LETTERS)
    data, offsets = to_byte_buffer(words.vocabulary)
    space_prefixed = from_bytes(
        np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))
    )
    return TokenizedTexts(space_prefixed, words.ids, words.offsets)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Return materialized word counts per language, pre-aggregating within each task."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BATCH_BYTES):
            words = _words(block["text"])
            token_langs = block["language"].to_numpy()[segment_ids(words.offsets)]
            keys, counts = np.unique(
                words.ids.astype(np.int64) * MAX_LANGUAGES + token_langs,
                return_counts=True,
            )
            word_ids, lang_ids = np.divmod(keys, MAX_LANGUAGES)
            yield pa.record_batch(
                {
                    "language": lang_ids,
                    "word": words.vocabulary.take(word_ids).cast(pa.binary()),
                    "n": counts,
                }
            )

    partial_counts = texts.mapInArrow(count_words, "language long, word binary, n long")
    return materialize(
        partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n")), "words"
    )


def _expected_counts(
    words: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over all word segmentations (the E-step), with shape (pieces, languages)."""
    broadcast_model = WorkerCachedBroadcast(
        words.sparkSession, (trie, log_probabilities)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_trie, log_probs = broadcast_model.get()
        counts = np.zeros_like(log_probs)
        for batch in batches:
            for lang_id in batch["language"].unique().to_pylist():
                lang_rows = batch.filter(pc.equal(batch["language"], lang_id))
                for chunk in bounded_slices(
                    byte_lengths(lang_rows["word"]), _LATTICE_BYTES
                ):
                    lattice = Lattice(lang_rows["word"][chunk], piece_trie)
                    counts[:, lang_id] += lattice.expected_counts(
                        log_probs[:, lang_id], lang_rows["n"][chunk].to_numpy()
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    summed = (
        words.mapInArrow(run_e_step, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros_like(log_probabilities)
    totals.flat[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return totals
