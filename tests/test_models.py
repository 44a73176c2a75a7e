"""Validate models against a reference solver, with gradient checks, and on held-out patients."""

from __future__ import annotations

import shutil
import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from prodrome import FIBROSIS_STUDY, InputError
from prodrome.batches import SparseBinaryMatrix
from prodrome.catalog import QUERIES
from prodrome.errors import ConvergenceError
from prodrome.models import comparison, logistic, risk
from prodrome.models.graphsage import GraphSage, train_graphsage_models
from prodrome.models.han import Han, train_han_models
from prodrome.models.networks import TrainingSchedule
from prodrome.models.sequence import MinimalGru, train_sequence_models
from prodrome.models.shards import N_SHARDS_CONF
from prodrome.operators.timelines import Timelines
from prodrome.session import map_concurrently, setting
from prodrome.sources.tables import StudyTables
from tests.comparison import select

PRODUCTION_WIDTH = 1786
HOLDOUT_PREDICATE = "diagnosis_event_dt >= '2019-01-01'"
CASE_CONTROL_MEMBERS_SQL = (
    f"SELECT DISTINCT target, eid, y_label, {HOLDOUT_PREDICATE} FROM case_control"
)
LABEL_TABLE_MEMBERS_SQL = f"SELECT target, eid, (target = disease)::INT, {HOLDOUT_PREDICATE} FROM assigned, targets"

TRAINERS = {
    "logistic": (risk.train_case_control_models, CASE_CONTROL_MEMBERS_SQL, 0.85),
    "graphsage": (train_graphsage_models, CASE_CONTROL_MEMBERS_SQL, 0.8),
    "sequence": (train_sequence_models, CASE_CONTROL_MEMBERS_SQL, 0.85),
    # Lower AUC threshold: negative histories are truncated like positive ones, and 20% of patients have no prior visit.
    "han": (train_han_models, LABEL_TABLE_MEMBERS_SQL, 0.7),
}


class Histories:
    """Features and labels for a study's eligible patients, loaded from the reference SQL into NumPy arrays."""

    def __init__(self, study: str):
        [(self.codes,)] = select(
            study,
            "SELECT list(code) FROM indicator_columns, study WHERE code NOT IN leaking",
        )
        patients = select(
            study,
            """SELECT eid, disease, diagnosis_event_dt >= '2019-01-01', list_distinct(flatten(list(kept_codes)))
               FROM history GROUP BY 1, 2, 3""",
        )
        self.eids, self.diseases, self.held_out = (
            np.array([row[i] for row in patients]) for i in range(3)
        )
        self.inputs = self.encode([row[3] for row in patients])

    def encode(self, code_sets: list[list[str]]) -> np.ndarray:
        return np.array(
            [
                [*(code in codes for code in self.codes), 1]
                for codes in map(set, code_sets)
            ],
            float,
        )


def chance(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-features @ weights))


def fit_gradient_descent(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression by gradient descent, preconditioned with a fixed Hessian bound."""
    ridge = 2 * penalty * (np.arange(features.shape[1]) < features.shape[1] - 1)
    preconditioner = np.linalg.inv(
        features.T @ features / (4 * len(features)) + np.diag(ridge)
    )
    weights = np.zeros(features.shape[1])
    while True:
        gradient = (
            features.T @ (chance(features, weights) - labels) / len(features)
            + ridge * weights
        )
        if np.abs(gradient).max() < 1e-13:
            return weights
        weights -= preconditioner @ gradient


@pytest.fixture(params=["awkward_study", "medium_study"])
def study(request) -> str:
    return request.getfixturevalue(request.param)


def test_code_coefficients_match_reference_solver(spark, study):
    data = Histories(study)
    expected = {
        (disease, term): np.exp(weight)
        for disease in set(data.diseases)
        for term, weight in zip(
            [*data.codes, "intercept"],
            fit_gradient_descent(data.inputs, data.diseases == disease, 0.005),
        )
    }
    actual = {
        row[:2]: row[2]
        for row in QUERIES["code_risk_coefficients"](spark, study).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-8)


def test_fit_raises_on_non_convergence(spark, awkward_study, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 3)
    with pytest.raises(ConvergenceError):
        QUERIES["code_risk_coefficients"](spark, awkward_study)


def test_solver_finds_optimum_at_production_width(spark):
    rng = np.random.default_rng(0)
    common_codes = rng.integers(0, 10, (600, 2))
    rare_codes = rng.integers(10, PRODUCTION_WIDTH, (600, 6))
    code_ids = [
        sorted(set(row)) for row in np.hstack([common_codes, rare_codes]).tolist()
    ]
    labels = (common_codes.min(axis=1) + rng.integers(3, size=600) < 4).astype(int)
    rows = [
        (str(i), ids, [], [int(label), 1 - int(label)])
        for i, (ids, label) in enumerate(zip(code_ids, labels))
    ]
    examples_df = spark.createDataFrame(
        rows, "eid string, code_ids array<int>, static array<double>, labels array<int>"
    )
    features = np.array(
        [
            np.isin(range(PRODUCTION_WIDTH + 1), [*ids, PRODUCTION_WIDTH])
            for ids in code_ids
        ],
        float,
    )
    expected_weights = fit_gradient_descent(features, labels, 0.005)

    model, _ = logistic.fit_logistic(examples_df, PRODUCTION_WIDTH, 0, [0.005])
    np.testing.assert_allclose(
        [*model.code_weights, model.intercept], expected_weights, atol=1e-8
    )
    # With two classes, each gets half of the binary weights, so doubling the penalty gives an equivalent model.
    first_model, second_model = logistic.fit_multinomial(
        examples_df, PRODUCTION_WIDTH, 0, 0.01
    )
    np.testing.assert_allclose(
        np.subtract(first_model.code_weights, second_model.code_weights),
        expected_weights[:-1],
        atol=5e-3,
    )


def test_penalty_tuning_evaluates_on_temporal_holdout(spark, study):
    data, expected = Histories(study), {}
    train_mask = ~data.held_out
    holdout_mask = data.held_out
    for disease in set(data.diseases[train_mask]):
        labels = data.diseases == disease
        for name, penalty in {"weak": 0.0005, "medium": 0.005, "strong": 0.05}.items():
            weights = fit_gradient_descent(
                data.inputs[train_mask], labels[train_mask], penalty
            )
            abs_errors = np.abs(
                labels[holdout_mask] - chance(data.inputs[holdout_mask], weights)
            )
            expected[disease, name] = pytest.approx(
                (
                    train_mask.sum(),
                    holdout_mask.sum(),
                    -np.log1p(-abs_errors).mean(),
                    np.mean(abs_errors**2),
                ),
                rel=1e-8,
            )
    assert {
        row[:2]: row[2:] for row in QUERIES["risk_model_tuning"](spark, study).collect()
    } == expected


def test_undiagnosed_patients_are_scored_on_full_code_history(spark, study):
    data, expected = Histories(study), {}
    undiagnosed_sql = "valid_visits ANTI JOIN index_rows USING (eid)"
    codes_by_eid = dict(
        select(
            study,
            f"SELECT eid, flatten(list(kept_codes)) FROM {undiagnosed_sql} GROUP BY eid",
        )
    )
    features = data.encode(list(codes_by_eid.values()))
    for disease in set(data.diseases):
        scores = chance(
            features, fit_gradient_descent(data.inputs, data.diseases == disease, 0.005)
        )
        expected |= {
            (eid, disease, len(set(codes_by_eid[eid]))): score
            for eid, score in zip(codes_by_eid, scores)
        }
    actual = {
        row[:3]: row[3]
        for row in QUERIES["score_undiagnosed_patients"](spark, study).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-8)


def test_saved_models_reject_mismatched_feature_columns(spark, awkward_study, tmp_path):
    tables = StudyTables(spark, awkward_study)
    models = risk.fit_code_models(tables.timelines)
    models.save(spark, str(tmp_path))
    assert risk.RiskModels.load(spark, str(tmp_path)) == models
    with pytest.raises(InputError, match="feature columns"):
        risk.score_undiagnosed(
            Timelines(tables.outcomes, tables.visits.drop("n19")), models
        )


def test_multiclass_model_beats_majority_class_baseline(spark, large_study):
    predictions = QUERIES["multiclass_disease_model"](spark, large_study).toPandas()
    expected = select(
        large_study,
        "SELECT eid, class_id, diagnosis_event_dt >= '2019-01-01' FROM cohort",
    )
    assert sorted(predictions.iloc[:, :3].itertuples(index=False)) == sorted(expected)

    training = predictions[~predictions.held_out]
    held_out = predictions[predictions.held_out]
    accuracy = np.mean(held_out.predicted_class_id == held_out.class_id)
    assert accuracy >= np.mean(held_out.class_id == training.class_id.mode()[0]) + 0.2
    assert held_out.confidence.mean() == pytest.approx(accuracy, abs=0.1)


@pytest.fixture(scope="module")
def trained(spark, large_study, tmp_path_factory) -> tuple[Path, dict]:
    """Train every per-disease model family on the large study and return the model directory and runs by family."""
    model_dir = tmp_path_factory.mktemp("models")
    timelines = StudyTables(spark, large_study).timelines
    runs = map_concurrently(
        spark,
        lambda family: TRAINERS[family][0](timelines, str(model_dir / family)),
        TRAINERS,
    )
    return model_dir, dict(zip(TRAINERS, runs))


def test_every_model_family_beats_majority_class_baseline(
    spark, large_study, trained, tmp_path
):
    model_dir, runs = trained
    run = comparison.compare_families(
        StudyTables(spark, large_study).timelines, str(model_dir), str(tmp_path)
    )

    predictions = run.scores.toPandas()
    reported_accuracy = dict(run.quality.select("model", "accuracy").collect())
    patients = select(
        large_study, f"SELECT eid, class_id FROM cohort WHERE {HOLDOUT_PREDICATE}"
    )
    [(majority_class,)] = select(
        large_study, f"SELECT mode(class_id) FROM cohort WHERE NOT {HOLDOUT_PREDICATE}"
    )
    for family in comparison.TRAINERS:
        family_preds = predictions[predictions.model == family]
        assert sorted(zip(family_preds.eid, family_preds.class_id)) == sorted(patients)
        assert reported_accuracy[family] == pytest.approx(
            np.mean(family_preds.predicted_class_id == family_preds.class_id)
        )
        assert (
            reported_accuracy[family]
            >= np.mean(family_preds.class_id == majority_class) + 0.2
        )
    han_preds = predictions[predictions.model == "han"]
    max_scores = runs["han"].scores.toPandas().groupby("eid").score.max()
    np.testing.assert_allclose(han_preds.score, max_scores[han_preds.eid], atol=1e-9)


def test_comparison_after_training_does_not_rescan_visits(
    spark, awkward_study, tmp_path
):
    tables = StudyTables(spark, awkward_study)
    n_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            n_scanned.add(batch.num_rows)
            yield batch

    def train(family: str) -> None:
        comparison.TRAINERS[family](
            timelines, str(tmp_path / family), TrainingSchedule(n_steps=1)
        )

    timelines = Timelines(
        tables.outcomes,
        tables.visits.mapInArrow(count_scanned_rows, tables.visits.schema),
    )
    map_concurrently(spark, train, comparison.TRAINERS)
    run = comparison.compare_families(
        timelines, str(tmp_path), str(tmp_path / "predictions")
    )

    assert not run.scores.isEmpty()
    assert n_scanned.value == len(comparison.TRAINERS) * tables.visits.count()


@pytest.mark.parametrize(
    "lists",
    [[[0, 299], [], [7], [299, 7], [1, 7, 256]], [[], []]],
    ids=["ragged", "no links"],
)
@pytest.mark.parametrize("stack", [(), (3,)], ids=["matrix", "stack"])
def test_sparse_products_match_dense_products(lists, stack):
    sparse = SparseBinaryMatrix(pa.array(lists, pa.list_(pa.int32())), 300)
    rng = np.random.default_rng(0)
    per_id, per_row = (
        rng.normal(size=(*stack, n, 4)) for n in (sparse.n_ids, len(lists))
    )
    for weights in (None, rng.normal(size=(*stack, len(sparse.ids), 1))):
        dense = np.zeros((*stack, len(lists), sparse.n_ids))
        dense[..., sparse.rows, sparse.ids] = 1 if weights is None else weights[..., 0]
        np.testing.assert_allclose(sparse.times(per_id, weights), dense @ per_id)
        np.testing.assert_allclose(
            sparse.transposed_times(per_row, weights), dense.mT @ per_row
        )
    np.testing.assert_allclose(
        sparse.dots(per_row, per_id)[..., 0],
        (per_row @ per_id.mT)[..., sparse.rows, sparse.ids],
    )


def test_network_scores_are_independent_of_shard_count(spark, awkward_study, tmp_path):
    timelines = StudyTables(spark, awkward_study).timelines

    def train_and_score(family: str) -> np.ndarray:
        run = comparison.TRAINERS[family](
            timelines, str(tmp_path / family), TrainingSchedule(n_steps=5)
        )
        return run.scores.toPandas().sort_values(["target", "eid"]).score.to_numpy()

    results = []
    for n_shards in (1, 4, 32):
        with setting(spark, N_SHARDS_CONF, n_shards):
            results.append(
                np.concatenate(
                    map_concurrently(spark, train_and_score, comparison.TRAINERS)
                )
            )
    np.testing.assert_allclose(results[1:], results[:-1], atol=1e-6, rtol=0)


@pytest.mark.parametrize("kind", TRAINERS)
def test_per_disease_models_meet_minimum_holdout_auc(large_study, trained, kind):
    run, (_, members_sql, min_auc) = trained[1][kind], TRAINERS[kind]

    scores = run.scores.toPandas()
    reported_auc = dict(run.quality.select("target", "auc").collect())
    assert sorted(scores.iloc[:, :4].itertuples(index=False)) == sorted(
        select(large_study, members_sql)
    )
    assert sorted(reported_auc) == sorted(FIBROSIS_STUDY.names)
    for target, patients in scores[scores.held_out].groupby("target"):
        case_scores, control_scores = (
            patients.score[patients.y_label == label].to_numpy() for label in (1, 0)
        )
        auc = np.mean(np.sign(case_scores[:, None] - control_scores) + 1) / 2
        assert auc >= min_auc
        assert reported_auc[target] == pytest.approx(auc, abs=1e-3)


@pytest.fixture(scope="module")
def relabelled_study(awkward_study, tmp_path_factory) -> str:
    """Copy the edge-case study and rotate each held-out patient's flags to the next disease."""
    study_dir = Path(
        shutil.copytree(
            awkward_study, tmp_path_factory.mktemp("relabelled"), dirs_exist_ok=True
        )
    )
    held_out_eids = [
        row[0]
        for row in select(
            awkward_study, f"SELECT eid FROM assigned WHERE {HOLDOUT_PREDICATE}"
        )
    ]
    outcomes = pd.read_parquet(study_dir / "outcomes.parquet")
    flag_indexer = outcomes.eid.isin(held_out_eids), FIBROSIS_STUDY.flags
    outcomes.loc[flag_indexer] = np.roll(
        outcomes.loc[flag_indexer].to_numpy(), 1, axis=1
    )
    outcomes.to_parquet(study_dir / "outcomes.parquet")
    return str(study_dir)


@pytest.mark.parametrize(
    ("name", "keys", "output"),
    [
        ("multiclass_disease_model", ["eid"], "confidence"),
        ("han_disease_models", ["target", "eid"], "score"),
        ("per_disease_risk_models", ["target", "eid", "y_label"], "score"),
        ("graphsage_disease_models", ["target", "eid", "y_label"], "score"),
        ("visit_sequence_models", ["target", "eid", "y_label"], "score"),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, awkward_study, relabelled_study, name, keys, output
):
    original, relabelled = (
        QUERIES[name](spark, study).toPandas()
        for study in (awkward_study, relabelled_study)
    )
    assert original[output].between(0, 1).all()
    merged = original.merge(relabelled, on=[*keys, "held_out"])
    assert merged.held_out.any()
    np.testing.assert_allclose(merged[f"{output}_x"], merged[f"{output}_y"], atol=1e-6)


@pytest.mark.parametrize("study_name", ["awkward_study", "small_study", "large_study"])
def test_subtypes_cluster_similar_histories(spark, request, study_name):
    study = request.getfixturevalue(study_name)
    data = Histories(study)
    subtypes = {
        row[:2]: row[2] for row in QUERIES["patient_subtypes"](spark, study).collect()
    }

    codes = data.inputs[:, :-1]
    assert len(subtypes) == codes.any(axis=1).sum() and set(subtypes.values()) <= {
        0,
        1,
        2,
        3,
    }
    for disease in set(data.diseases):
        member_mask = (data.diseases == disease) & codes.any(axis=1)
        vectors = pd.DataFrame(
            codes[member_mask]
            / np.linalg.norm(codes[member_mask], axis=1, keepdims=True)
        )
        cluster_ids = np.array(
            [subtypes[eid, disease] for eid in data.eids[member_mask]]
        )
        assert len(vectors.drop_duplicates()) == len(
            vectors.assign(group=cluster_ids).drop_duplicates()
        )
        within_cluster_sse = (
            np.square(vectors - vectors.groupby(cluster_ids).transform("mean"))
            .to_numpy()
            .sum()
        )
        assert (
            within_cluster_sse
            <= 0.97 * np.square(vectors - vectors.mean()).to_numpy().sum()
        )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if ".models." in query.__module__]
)
def test_empty_tables_produce_no_scores(spark, empty_study, name):
    assert QUERIES[name](spark, empty_study).isEmpty()


class TestNetworkArithmetic:
    N_DISEASES, N_CODES, N_STATIC = 2, 5, 3
    BATCH = pa.record_batch(
        {
            "code_ids": [[0, 2, 4], [], [1], [0, 1]],
            "recent_code_ids": [[2, 4], [], [], [0]],
            "chapter_ids": [[0, 25], [], [3], [0, 3]],
            "days": [[[0], [], [2, 4], [2]], [[]], [[1]], [[0, 1], [1]]],
            "static": [
                [0.5, -1.0, 0.0],
                [0.0, 0.0, 0.0],
                [2.0, 0.1, -0.3],
                [-0.7, 1.2, 0.4],
            ],
        }
    )

    def tensors(self, network) -> dict[str, np.ndarray]:
        shapes = {
            "code_neighbours": (network.n_codes, self.N_STATIC),
            **network.shapes(),
        }
        shapes |= {
            f"{path}/neighbours": (n, self.N_STATIC)
            for path, n in getattr(network, "meta_paths", {}).items()
        }
        rng = np.random.default_rng(0)
        return {
            name: rng.normal(0, 0.5, (self.N_DISEASES, *shape))
            for name, shape in shapes.items()
        }

    @pytest.mark.parametrize(
        "network",
        [
            GraphSage(N_DISEASES, N_CODES, N_STATIC),
            Han(N_DISEASES, N_CODES, N_STATIC),
            MinimalGru(N_CODES, N_STATIC),
        ],
        ids=["graphsage", "han", "sequence"],
    )
    def test_gradients_match_finite_differences_and_patients_are_independent(
        self, network
    ):
        tensors = self.tensors(network)
        rng = np.random.default_rng(1)
        logits, backward = network.forward(tensors, self.BATCH)
        np.testing.assert_allclose(
            network.forward(tensors, self.BATCH.slice(2))[0], logits[:, 2:]
        )

        d_logits = rng.normal(size=logits.shape)
        gradients = backward(d_logits)
        for name in network.shapes():
            eps = 1e-6 * rng.normal(size=tensors[name].shape)
            f_plus, f_minus = (
                network.forward({**tensors, name: tensors[name] + delta}, self.BATCH)[0]
                for delta in (eps, -eps)
            )
            assert np.sum(gradients[name] * eps) == pytest.approx(
                np.sum(d_logits * (f_plus - f_minus)) / 2, rel=1e-5
            ), name

    @pytest.mark.parametrize("kind", [GraphSage, Han, MinimalGru])
    def test_memory_per_patient_does_not_scale_with_code_count(self, kind):
        def measure_bytes_per_patient(n_codes: int) -> float:
            network = kind(
                *[self.N_DISEASES] * (kind is not MinimalGru), n_codes, self.N_STATIC
            )
            tensors = self.tensors(network)
            batch = pa.concat_batches([self.BATCH] * 2000)
            tracemalloc.start()
            logits, backward = network.forward(tensors, batch)
            backward(logits)
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            return peak_bytes / batch.num_rows

        assert measure_bytes_per_patient(
            PRODUCTION_WIDTH
        ) < 1.2 * measure_bytes_per_patient(self.N_CODES)

    def test_sequence_model_matches_stepwise_recurrence(self):
        network = MinimalGru(self.N_CODES, self.N_STATIC, 4)
        tensors = self.tensors(network)
        logits = network.forward(tensors, self.BATCH)[0]
        weights = {name: tensor[1] for name, tensor in tensors.items()}
        for i, patient in enumerate(self.BATCH.to_pylist()):
            state = np.zeros(4)
            for prev_codes, codes in zip([[], *patient["days"]], patient["days"]):
                gate = 1 / (
                    1
                    + np.exp(
                        -weights["gate"][codes].sum(axis=0) - np.linspace(-4, 0, 4)
                    )
                )
                candidate = np.tanh(
                    weights["today"][codes].sum(axis=0)
                    + weights["day_before"][prev_codes].sum(axis=0)
                )
                state = (1 - gate) * state + gate * candidate
            assert logits[1, i] == pytest.approx(
                state @ weights["output"] + patient["static"] @ weights["static"]
            )
