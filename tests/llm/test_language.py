"""Check the lattice against brute-force enumeration of segmentations, and language predictions on held-out texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prodrome import InputError
from prodrome.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from prodrome.llm.lattice import Lattice, PieceTrie
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, table, with_clashing_columns

PIECES = [bytes([byte]) for byte in range(256)] + [b"ab", b"ba", b"aa", b"abab", b"bca"]
LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic training sentences.
TRAINING_SAMPLES = [
    (
        "The weather was cold and the children stayed in the house with their mother.",
        "en",
    ),
    (
        "She thought that nothing would change, but everything was different through the night.",
        "en",
    ),
    ("Das Wetter war kalt und die Kinder blieben mit ihrer Mutter im Haus.", "de"),
    (
        "Sie dachte, dass sich nichts ändern würde, aber über Nacht war alles anders.",
        "de",
    ),
    ("Погода была холодной, и дети остались дома со своей матерью.", "ru"),
    ("Unlabelled words teach nothing.", None),
    (None, "en"),
]


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(
            spark,
            [(n, *row) for n, row in enumerate(TRAINING_SAMPLES)],
            LABELLED_SCHEMA,
        ),
        n_iterations=2,
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.text("abc", min_size=1, max_size=8).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_sums_over_all_segmentations(words):
    probs = np.random.default_rng(0).random((len(PIECES), 2))
    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    frequencies = np.arange(1, len(words) + 1)

    likelihoods = np.array(
        [
            sum(probs[piece_ids].prod(axis=0) for piece_ids in iter_segmentations(word))
            for word in words
        ]
    )
    counts = np.zeros(len(PIECES))
    for word, frequency, likelihood in zip(words, frequencies, likelihoods[:, 0]):
        for piece_ids in iter_segmentations(word):
            np.add.at(
                counts, piece_ids, frequency * probs[piece_ids, 0].prod() / likelihood
            )

    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(probs)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probs[:, 0]), frequencies), counts
    )


def test_identifies_language_of_unseen_sentences_ignoring_labels(spark, model):
    rows = [
        (1, "THEY WERE WITH THEIR FATHER!!", "de"),
        (2, "Die Nacht ist nicht kalt", None),
        (3, "дети дома", "en"),
    ]
    documents = table(spark, [*rows, (4, "1 + 2 = 3 €", "en")], LABELLED_SCHEMA)
    predictions = identify_language(documents, model).select("doc_id", "lang_pred")
    assert dict(predictions.collect()) == {1: "en", 2: "de", 3: "ru", 4: "und"}
    assert to_multiset(filter_by_language(documents, model)) == to_multiset(rows)
    assert to_multiset(filter_by_language(documents, model, ["ru"])) == to_multiset(
        rows[2:]
    )


def test_only_texts_without_letters_are_undetermined(odd_documents, model):
    predictions = identify_language(
        with_clashing_columns(odd_documents, "score", "LANG_PRED"), model
    )
    rows = predictions.select("doc_id", "text", "lang_pred", "score").collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(EDGE_CASE_ROWS)
    for _, text, language, score in rows:
        if any(map(str.isalpha, text or "")):
            assert language in ("de", "en", "ru") and 1 / 3 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_tie_picks_first_language_and_empty_model_predicts_undetermined(spark):
    documents = table(
        spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA
    )
    tied_df = identify_language(
        documents, train_language_model(documents, n_iterations=1)
    )
    assert to_multiset(tied_df.select("lang_pred", "score")) == to_multiset(
        [("a", 0.5)] * 2
    )
    untrained_df = identify_language(
        documents, train_language_model(documents.limit(0))
    )
    assert to_multiset(untrained_df.select("lang_pred", "score")) == to_multiset(
        [("und", 0)] * 2
    )


def test_rejects_too_many_labels(spark):
    with pytest.raises(InputError, match="more than"):
        train_language_model(
            spark.range(300).selectExpr(
                "id AS doc_id", "'a' AS text", "string(id) AS lang"
            )
        )
