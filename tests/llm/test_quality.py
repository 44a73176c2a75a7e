"""Test the quality rules against a Python reference, and classifier convergence and generalisation. Low-quality texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from prodrome.llm.quality_classifier import (
    QualityModel,
    dual_coordinate_descent,
    filter_by_quality,
    ngram_indicators,
    score_quality,
    train_quality_model,
)
from prodrome.llm.quality_rules import Rule, apply_rules, filter_by_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_prose,
    table,
    with_clashing_columns,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = {
    "symbols_per_word": lambda text: text.replace(" ", " | "),
    "exclamations_per_word": lambda text: text.upper().replace(" ", "!! "),
    "repeated_word_share": lambda text: f"{text.split()[0]} " * 60,
}


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


class TestRules:
    def test_counts_match_reference_on_edge_case_rows(self, odd_documents):
        result_df = apply_rules(
            with_clashing_columns(odd_documents, "n_words", "kept", "x")
        )
        metric_columns = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ]
        rows = result_df.select("doc_id", *metric_columns, "kept").collect()
        assert to_multiset(row[:-1] for row in rows) == to_multiset(
            (doc_id, *reference_counts(text)) for doc_id, text in EDGE_CASE_ROWS
        )
        assert not any(row["kept"] and row["base_failed"] for row in rows)

    def test_each_corruption_fails_its_rule(self, spark):
        clean = generate_prose(80, 0)
        corrupted = {
            metric: corrupt(clean) for metric, corrupt in TEXT_CORRUPTIONS.items()
        } | {
            "n_words": "too short",
            "mean_word_length": clean.replace(" ", "-" * 20 + " "),
            "stop_word_share": " ".join(f"item{n}" for n in range(60)),
            "duplicate_line_share": "the menu\n" * 9,
        }
        documents = table(
            spark, [("clean", clean), *corrupted.items()], "kind string, text string"
        )
        failed_rules = dict(
            apply_rules(documents).select("kind", "failed_rules").collect()
        )
        assert failed_rules["clean"] == [] and all(
            metric in failed_rules[metric] for metric in corrupted
        )
        assert to_multiset(filter_by_rules(documents)) == to_multiset(
            [("clean", clean)]
        )

    def test_thresholds_are_inclusive(self, spark):
        documents = table(
            spark,
            [(n_words, generate_prose(n_words, 0)) for n_words in (11, 12, 13, 14)],
        )
        assert to_multiset(
            filter_by_rules(documents, [Rule("n_words", least=12, most=13)]).select(
                "doc_id"
            )
        ) == to_multiset([[12], [13]])

    def test_plan_is_single_projection_without_python_udfs(
        self, spark, small_study, capsys
    ):
        apply_rules(spark.read.parquet(f"{small_study}/documents.parquet")).explain()
        plan = capsys.readouterr().out
        assert not re.search("Python|Arrow|Exchange|Generate", plan)
        assert plan.count("array_remove(split(") == 1


class TestClassifier:
    def test_coordinate_descent_minimises_hinge_loss(self):
        rng = np.random.default_rng(0)
        features = rng.normal(size=(80, 3))
        labels = np.sign(features @ [1, -2, 0.5] + 0.5 + rng.normal(size=80))
        weights, bias = dual_coordinate_descent(
            [(np.arange(3), row) for row in features], labels, 3, cost=1
        )

        def objective(params: np.ndarray) -> float:
            return (
                params @ params / 2
                + np.maximum(0, 1 - labels * (features @ params[:3] + params[3])).sum()
            )

        solution = np.append(weights, bias)
        assert objective(solution) <= 1.01 * min(
            map(objective, solution + rng.normal(0, 0.1, (2000, 4)))
        )

    def test_ngram_features_are_binary_and_scaled_by_log_count_ratio(self):
        indicators = ngram_indicators(
            pa.array(["oak", "oak", "oak elm oak elm oak", "elm", ""])
        )
        assert (
            indicators[2] == ngram_indicators(pa.array(["elm oak elm"]))[0]
            and len(indicators[4]) == 0
        )
        oak_features = set(indicators[0].as_py())
        elm_features = set(indicators[3].as_py())
        [oak_index], [elm_index] = (
            oak_features - elm_features,
            elm_features - oak_features,
        )
        rows = [row.values.to_numpy() for row in indicators]
        model = QualityModel.fit(
            rows, np.array([True, True, True, False, False]), cost=1
        )
        assert model.ratios[oak_index] - model.ratios[elm_index] == pytest.approx(
            np.log((1 + 3) / (1 + 0)) - np.log(2 / 2)
        )

    def test_classifies_unseen_texts_and_scores_edge_case_rows(
        self, spark, odd_documents
    ):
        transforms = [str, str, str, *TEXT_CORRUPTIONS.values()]
        rows = [(n, transforms[n % 6](generate_prose(40 + n, n))) for n in range(120)]
        labels = [(n, int(n % 6 < 3)) for n in range(60)] + [
            (0, 1),
            (3, 1),
            (70, None),
            (None, 0),
            (999, 0),
        ]
        model = train_quality_model(
            table(spark, rows + rows[:5]), table(spark, labels, LABELS_SCHEMA)
        )

        assert to_multiset(
            filter_by_quality(table(spark, rows[60:]), model)
        ) == to_multiset(row for row in rows[60:] if row[0] % 6 < 3)
        scored_rows = score_quality(
            with_clashing_columns(odd_documents, "score", "predicted"), model
        ).collect()
        assert to_multiset(row[:2] for row in scored_rows) == to_multiset(
            EDGE_CASE_ROWS
        )
        assert all(
            0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
            for row in scored_rows
        )

    @pytest.mark.parametrize(
        ("labels", "side"), [([], 0), ([(2, 1), (3, 1)], 1), ([(2, 0), (100, 0)], -1)]
    )
    def test_prediction_is_constant_with_fewer_than_two_classes(
        self, spark, odd_documents, labels, side
    ):
        model = train_quality_model(odd_documents, table(spark, labels, LABELS_SCHEMA))
        assert set(
            np.sign(model.score(pa.array(["", generate_prose(50, 8)])).to_numpy() - 0.5)
        ) == {side}

    def test_training_sample_respects_size_limits(self, spark):
        documents = table(spark, [(n, f"word{n}") for n in range(50)])
        labels = table(spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA)
        # Each text has two n-gram features: its own word and a word shape shared by all texts.
        assert (
            np.count_nonzero(
                train_quality_model(documents, labels, max_documents=9).ratios
            )
            == 9 + 1
        )
        assert (
            np.count_nonzero(
                train_quality_model(documents, labels, max_indicators=14).ratios
            )
            == 7 + 1
        )
