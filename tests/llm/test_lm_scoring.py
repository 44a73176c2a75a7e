"""Check the n-gram automaton against a recursive, pure-Python reference model."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from prodrome.llm.automaton import PRIOR_POWER, PRIOR_SCALE
from prodrome.llm.lm_scoring import score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_prose,
    table,
    with_clashing_columns,
    words_of,
)

END_TOKEN = " end "
ROWS = EDGE_CASE_ROWS + [
    (200 + n, generate_prose(150, n) + f" unseen{n} the") for n in range(12)
]


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.ngrams = Counter()
        self.histories = Counter()
        for history, word in (ngram for text in texts for ngram in self.steps(text)):
            for start in range(len(history) + 1):
                self.ngrams[history[start:], word] += 1
                self.histories[history[start:]] += 1
        self.words = [word for history, word in self.ngrams if not history]

    def steps(self, text: str | None) -> list[tuple[tuple[str, ...], str]]:
        tokens = (END_TOKEN, *words_of(text, lower=True), END_TOKEN)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, history: tuple[str, ...], word: str) -> float:
        if not history:
            return (self.ngrams[(), word] + 0.1) / (
                self.histories[()] + 0.1 * (len(self.words) + 1)
            )
        prior = PRIOR_SCALE * max(self.histories[history], 1) ** PRIOR_POWER
        return (self.ngrams[history, word] + prior * self.chance(history[1:], word)) / (
            self.histories[history] + prior
        )

    def result(self, text: str | None) -> tuple:
        text_ngrams = self.steps(text)
        return (
            len(text_ngrams),
            sum(self.ngrams[(), word] > 0 for _, word in text_ngrams),
            self.histories[()],
            sum(math.log10(self.chance((), word)) for _, word in text_ngrams),
            sum(math.log10(self.chance(*ngram)) for ngram in text_ngrams),
        )


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 2**20), (3, 2000), (4, 2**20)])
def test_scores_match_reference_for_any_block_size(spark, order, block_bytes):
    held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in ROWS]
    model = ReferenceModel(
        [text for (_, text), is_held_out in zip(ROWS, held_out) if not is_held_out],
        order,
    )
    documents = with_clashing_columns(table(spark, ROWS), "held_out", "block", "score")

    actual = score_documents(
        documents, F.col("doc_id") % 3 == 0, order, block_bytes
    ).collect()

    expected = [
        (doc_id, is_held_out, *model.result(text))
        for (doc_id, text), is_held_out in zip(ROWS, held_out)
    ]
    sorted_results = (
        sorted(map(tuple, rows), key=lambda row: str(row[:3]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-10
        )


def test_reference_probabilities_sum_to_one_for_every_history():
    model = ReferenceModel(["a b a c", "a b", "", "c c c"], order=3)
    for history in [*model.histories, ("never", "a"), ("a", "never")]:
        assert sum(
            model.chance(history, word) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = score_documents(table(spark, [(1, "a b"), (2, None)]), F.lit(True))
    assert sorted(scored_df.collect()) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
