"""Tests that approximate queries stay within their error bounds relative to brute-force results."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from prodrome.catalog import QUERIES
from prodrome.errors import ConvergenceError
from prodrome.graph.similarity import similar_patients
from tests.comparison import select


@pytest.fixture(params=["awkward_study", "large_study"])
def study(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_code_patient_counts_within_tolerance(spark, study):
    exact = select(
        study,
        """SELECT code, coalesce(period, 'all'), count(*), count(DISTINCT eid)
           FROM (SELECT eid, left(event_dt::VARCHAR, 4) AS period, unnest(all_codes) AS code FROM valid_visits)
           GROUP BY code, ROLLUP (period)""",
    )
    estimated = sorted(
        map(tuple, QUERIES["approx_code_patient_counts"](spark, study).collect())
    )

    assert [row[:3] for row in estimated] == [row[:3] for row in sorted(exact)]
    exact_counts = np.array([row[3] for row in sorted(exact)])
    error = np.abs(np.array([row[3] for row in estimated]) - exact_counts)
    assert np.mean(error <= np.maximum(0.05 * exact_counts, 2)) >= 0.95
    assert np.all(error <= np.maximum(0.15 * exact_counts, 5))


def test_approx_history_quantiles_within_tolerance(spark, study):
    exact = select(
        study, "SELECT disease, list(lead_days) FROM history GROUP BY disease"
    )
    leads = {disease: np.array(days) for disease, days in exact}
    estimated = QUERIES["approx_history_quantiles"](spark, study).collect()

    assert sorted(row[:2] for row in estimated) == [
        (name, p) for name in sorted(leads) for p in (5, 25, 50, 75, 95)
    ]
    for disease, percentile, n_visits, lead_days in estimated:
        assert n_visits == len(leads[disease]) and lead_days in leads[disease]
        assert 100 * np.mean(leads[disease] < lead_days) <= percentile + 1
        assert 100 * np.mean(leads[disease] <= lead_days) >= percentile - 1


def compute_similarity_recall(neighbours: list, histories: dict[str, list]) -> float:
    """Validate neighbours against all-pairs Jaccard scores and return their total divided by the exact top-10 total."""
    eid_to_index = {eid: row for row, eid in enumerate(histories)}
    vocabulary = sorted({code for codes in histories.values() for code in codes})
    multi_hot = np.array(
        [np.isin(vocabulary, codes) for codes in histories.values()], float
    )
    intersection = multi_hot @ multi_hot.T
    jaccard = intersection / np.maximum(
        multi_hot.sum(axis=1)[:, None] + multi_hot.sum(axis=1) - intersection, 1
    )
    np.fill_diagonal(jaccard, 0)

    neighbour_ids = defaultdict(list)
    for eid, neighbour_eid, similarity in neighbours:
        assert similarity == jaccard[eid_to_index[eid], eid_to_index[neighbour_eid]] > 0
        neighbour_ids[eid].append(neighbour_eid)
    for eid, row in eid_to_index.items():
        assert (
            len(neighbour_ids[eid])
            == len(set(neighbour_ids[eid]))
            == min(10, np.count_nonzero(jaccard[row]))
        )
    return sum(row[2] for row in neighbours) / np.sort(jaccard, axis=1)[:, -10:].sum()


def test_similar_patients_meets_recall_threshold(spark, study):
    histories = dict(select(study, "SELECT eid, list(code) FROM edges GROUP BY eid"))
    assert (
        compute_similarity_recall(
            QUERIES["similar_patients"](spark, study).collect(), histories
        )
        >= 0.9
    )


def test_similarity_search_converges_with_full_neighbour_lists(spark):
    rng = np.random.default_rng(0)
    histories = {
        f"random {n}": sorted(rng.choice(60, 8, replace=False).tolist())
        for n in range(1500)
    }
    histories |= {f"copy {n}": [1, 2, 3] for n in range(750)}
    histories |= {
        "no codes": [],
        "alone": [60],
        "rare": [61],
        "rare and busy": [*range(40), 61],
    }
    histories_df = spark.createDataFrame(
        list(histories.items()), "eid string, code_ids array<int>"
    )

    neighbours = similar_patients(
        histories_df, n_codes=62, block_size=8, quality=0.95
    ).collect()

    assert compute_similarity_recall(neighbours, histories) >= 0.92
    with pytest.raises(ConvergenceError, match="assure only"):
        similar_patients(
            histories_df, n_codes=62, block_size=8, quality=0.95, max_passes=1
        )


@pytest.mark.parametrize(
    "name",
    ["approx_code_patient_counts", "approx_history_quantiles", "similar_patients"],
)
def test_empty_input_returns_no_estimates(spark, empty_study, name):
    assert QUERIES[name](spark, empty_study).isEmpty()
