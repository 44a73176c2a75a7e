"""Licence notice detection with a trained paragraph classifier.

A multinomial logistic regression on a paragraph's word unigrams and bigrams predicts a licence family
or ``unknown``. The temperature and the ``unknown`` bias are calibrated on held-out examples. A predicted
family is confirmed if the paragraph contains most of the bigrams of one of its templates.

Paragraphs are split at line breaks, except where a sentence wraps from one short line to the next.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.batches import log_softmax
from prodrome.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from prodrome.llm.documents import temp_column_name
from prodrome.llm.licence_notices import (
    NOTICE_SUFFIXES,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    TEMPLATES,
)
from prodrome.llm.texts import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_byte_buffer,
    normalize_texts,
    from_bytes,
    apply_text_udf,
    is_in_byte_set,
)
from prodrome.optimisation import minimise

UNKNOWN = "unknown"

_FINDINGS_SCHEMA = "array<struct<paragraph: long, family: string, probability: double, similarity: double>>"
_WRAPPED_LINE_BYTES = 100
_VARIANTS_PER_TEXT = 48
_L2_PENALTY = 1e-4
_TOLERANCE = 1e-4
_MAX_STEPS = 5000


def split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all paragraphs and each text's offsets into them. Blank lines belong to the preceding paragraph."""
    data, text_offsets = to_byte_buffer(texts)
    line_offsets = distinct(
        np.concatenate([np.flatnonzero(data == ord("\n")) + 1, text_offsets])
    )
    lengths = np.diff(line_offsets)
    breaks = line_offsets[1:-1]
    last_bytes = data[breaks - 2 - (data[breaks - 2] == ord("\r"))]
    is_blank = is_in_byte_set(data[line_offsets[:-1]], b"\r\n")
    is_short = (lengths <= _WRAPPED_LINE_BYTES) & ~is_blank
    is_wrapped = is_short[:-1] & is_short[1:] & ~is_in_byte_set(last_bytes, b".!?")
    paragraph_offsets = distinct(
        np.concatenate([breaks[~is_wrapped & ~is_blank[1:]], text_offsets])
    )
    return from_bytes(data, paragraph_offsets), np.searchsorted(
        paragraph_offsets, text_offsets
    )


class NgramVocabulary:
    """Maps the word unigrams and bigrams of a lower-case corpus to feature ids, with unigrams first."""

    def __init__(self, corpus: pa.Array):
        words = TokenizedTexts.split(corpus, NOT_ALPHANUMERIC)
        self._words = words.vocabulary
        bigram_starts = np.flatnonzero(words.n_left() > 1)
        self._pairs = distinct(
            words.ids[bigram_starts].astype(np.int64) << 32
            | words.ids[bigram_starts + 1]
        )
        self.n_words, self.n_features = len(self._words), len(self._words) + len(
            self._pairs
        )

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature ids of each lower-case paragraph, and the per-paragraph offsets."""
        words = TokenizedTexts.split(paragraphs, NOT_ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.vocabulary, self._words)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[positions].astype(np.int64)
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigrams = word_ids[bigram_starts] << 32 | word_ids[bigram_starts + 1]
        bigram_ids = np.searchsorted(self._pairs, bigrams)
        is_known = self._pairs.take(bigram_ids, mode="clip") == bigrams
        bigram_keys = (
            rows[bigram_starts[is_known]] << 32 | self.n_words + bigram_ids[is_known]
        )
        keys = distinct(np.concatenate([rows << 32 | word_ids, bigram_keys]))
        return keys & 0xFFFFFFFF, lengths_to_offsets(
            np.bincount(keys >> 32, minlength=len(paragraphs))
        )


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier.

    ``weights`` has shape (features, classes), with `UNKNOWN` as the last class. ``templates`` holds the
    bigram sets of each family's templates.
    """

    families: tuple[str, ...]
    vocabulary: NgramVocabulary
    weights: np.ndarray
    biases: np.ndarray
    templates: tuple[list[frozenset[int]], ...]

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _softmax(segment_sums(self.weights[features], offsets) + self.biases)

    def findings(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the paragraphs classified as a licence family and their template similarity."""
        paragraphs, text_offsets = split_paragraphs(normalize_texts(texts))
        features, offsets = self.vocabulary.features(paragraphs)
        probabilities = self.probabilities(features, offsets)
        match_idx = np.flatnonzero(probabilities.argmax(axis=1) < len(self.families))
        family_ids = probabilities[match_idx].argmax(axis=1)
        similarities = np.zeros(len(match_idx))
        for i, (paragraph_idx, family_id) in enumerate(zip(match_idx, family_ids)):
            feature_set = set(
                features[offsets[paragraph_idx] : offsets[paragraph_idx + 1]].tolist()
            )
            similarities[i] = max(
                len(bigrams & feature_set) / len(bigrams)
                for bigrams in self.templates[family_id]
            )
        findings = to_struct_array(
            paragraph=match_idx - text_offsets[segment_ids(text_offsets)[match_idx]],
            family=pa.array(self.families).take(family_ids),
            probability=probabilities[match_idx, family_ids],
            similarity=similarities,
        )
        return to_list_array(findings, np.searchsorted(match_idx, text_offsets))


def train_licence_model(
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
) -> LicenceModel:
    """Train and calibrate a model on augmented templates. Each template must have at least two words.

    Augmentation adds prefixes, suffixes and noise words, and may drop a word. `UNKNOWN` is trained on hard
    negatives and empty texts augmented the same way. A quarter of the variants are held out for calibration.
    """
    class_texts = [*templates.values(), [*hard_negatives, *[""] * len(hard_negatives)]]
    corpus = [text for texts in class_texts for text in texts] + [
        *NOTICE_PREFIXES,
        *NOTICE_SUFFIXES,
    ]
    vocabulary = NgramVocabulary(normalize_texts(pa.array(corpus)))
    noise_words = " ".join(corpus).split()
    rng = random.Random(0)

    def generate_examples(n_variants: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        examples = [
            (text, label) for label, texts in enumerate(class_texts) for text in texts
        ] * n_variants
        variants = pa.array(
            [_augment_text(text, noise_words, rng) for text, _ in examples]
        )
        return *vocabulary.features(normalize_texts(variants)), np.array(
            [label for _, label in examples]
        )

    def extract_bigrams(texts: Sequence[str]) -> list[frozenset[int]]:
        features, offsets = vocabulary.features(normalize_texts(pa.array(texts)))
        return [
            frozenset(ids[ids >= vocabulary.n_words].tolist())
            for ids in np.split(features, offsets[1:-1])
        ]

    weights, biases = _fit(
        *generate_examples(_VARIANTS_PER_TEXT * 3 // 4), vocabulary.n_features
    )
    features, offsets, labels = generate_examples(_VARIANTS_PER_TEXT // 4)
    scale, shift = _calibrate(segment_sums(weights[features], offsets) + biases, labels)
    template_bigrams = tuple(map(extract_bigrams, templates.values()))
    return LicenceModel(
        tuple(templates),
        vocabulary,
        weights * scale,
        biases * scale + shift,
        template_bigrams,
    )


def scan_licences(
    documents: DataFrame, model: LicenceModel, min_similarity: float = 0.65
) -> DataFrame:
    """Detect licence notices in each text and add the columns below. Requires no shuffle.

    - ``findings``: every paragraph (0-indexed) with a predicted ``family``, its ``probability``, and its
      ``similarity``, the largest fraction of a template's bigrams that the paragraph contains;
    - ``families``: the sorted, distinct families of the findings that reach ``min_similarity``;
    - ``licence``: the most probable of these, with ties broken by name, or ``unknown`` if there are none.

    A null or empty text has no findings.
    """
    temp_col = temp_column_name()
    confirmed = F.filter(
        temp_col, lambda finding: finding["similarity"] >= min_similarity
    )
    ranked = F.transform(
        confirmed,
        lambda match: F.struct(-match["probability"], match["family"].alias("family")),
    )
    output_columns = {
        "licence": F.coalesce(F.array_min(ranked)["family"], F.lit(UNKNOWN)),
        "families": F.sort_array(F.array_distinct(confirmed["family"])),
        "findings": F.col(temp_col),
    }
    scanned = documents.withColumn(
        temp_col,
        apply_text_udf(documents.sparkSession, model.findings, _FINDINGS_SCHEMA),
    )
    return scanned.withColumns(output_columns).drop(temp_col)


def _augment_text(text: str, noise_words: Sequence[str], rng: random.Random) -> str:
    def maybe_keep(phrase: str) -> str:
        return phrase if rng.random() < 0.5 else ""

    def sample_noise() -> str:
        return maybe_keep(
            " etc ".join(["", *rng.choices(noise_words, k=rng.randrange(16)), ""])
        )

    words = text.split()
    if len(words) > 6 and rng.random() < 0.3:
        words.pop(rng.randrange(len(words)))
    return " ".join(
        [
            sample_noise(),
            maybe_keep(rng.choice(NOTICE_PREFIXES)),
            *words,
            maybe_keep(rng.choice(NOTICE_SUFFIXES)),
            sample_noise(),
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(log_softmax(logits))


def _fit(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and biases that minimise the mean log loss with L2 regularisation."""
    rows = segment_ids(offsets)
    one_hot = np.eye(labels.max() + 1)[labels]

    def loss_and_gradient(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coefs = params.reshape(one_hot.shape[1], n_features + 1)
        logits = np.column_stack(
            [
                np.bincount(rows, coef[features], len(labels)) + coef[-1]
                for coef in coefs
            ]
        )
        probabilities = _softmax(logits)
        errors = np.ascontiguousarray((probabilities - one_hot).T) / len(labels)
        gradient = [
            np.append(np.bincount(features, error[rows], n_features), error.sum())
            for error in errors
        ]
        loss = _log_loss(probabilities, labels) + _L2_PENALTY / 2 * (params**2).sum(
            axis=1
        )
        return loss, np.concatenate(gradient) + _L2_PENALTY * params

    initial_params = np.zeros((1, one_hot.shape[1] * (n_features + 1)))
    fitted_params = (
        minimise(loss_and_gradient, initial_params, _TOLERANCE, _MAX_STEPS)
        .reshape(-1, n_features + 1)
        .T
    )
    return np.ascontiguousarray(fitted_params[:-1]), fitted_params[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search for the inverse temperature and `UNKNOWN` bias shift that minimise the log loss."""
    unknown_one_hot = np.eye(logits.shape[1])[-1]
    grid = product(
        np.geomspace(0.5, 2, 13), np.linspace(-2, 2, 17)[:, None] * unknown_one_hot
    )
    return min(
        grid,
        key=lambda params: _log_loss(_softmax(logits * params[0] + params[1]), labels),
    )


def _log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    return -np.log(
        np.maximum(probabilities[np.arange(len(labels)), labels], 1e-300)
    ).mean()
