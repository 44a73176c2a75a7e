"""Tests for case-control matching against a brute-force search, using synthetic patients."""

from __future__ import annotations

import datetime
import random

import pytest

from prodrome import FIBROSIS_STUDY
from prodrome.operators.matching import matched_sets
from prodrome.operators.timelines import Timelines


def date_from_offset(days: int) -> str:
    return (datetime.date(2010, 1, 1) + datetime.timedelta(days)).isoformat()


@pytest.mark.parametrize("n_days", [3, 60], ids=["mostly ties", "spread out"])
def test_selects_nearest_controls_across_case_slices(spark, n_days):
    rng = random.Random(n_days)
    patients = [
        (
            str(n),
            rng.randrange(3),
            rng.choice([0.0, -0.0, 0.0, 1.0, None]),
            *rng.sample(range(3 * n_days), 2),
        )
        for n in range(600)
    ]
    outcomes = [
        (eid, date_from_offset(end), *(int(n == disease) for n in range(7)))
        for eid, disease, _, _, end in patients
    ]
    timelines = Timelines(
        spark.createDataFrame(outcomes, ["eid", "event_dt", *FIBROSIS_STUDY.flags]),
        spark.createDataFrame(
            [(eid, date_from_offset(start)) for eid, _, _, start, _ in patients],
            ["eid", "event_dt"],
        ),
    )
    static_df = spark.createDataFrame(
        [(eid, sex) for eid, _, sex, _, _ in patients], "eid string, sex double"
    )

    matched_df = matched_sets(timelines, static_df, ["sex"], cases_per_slice=50)

    expected = []
    for case_eid, target, sex, case_start, cutoff in patients:
        candidates = sorted(
            (abs(start - case_start), eid)
            for eid, disease, candidate_sex, start, end in patients
            if sex is not None
            and candidate_sex == sex
            and disease != target
            and start < cutoff < end
        )
        if case_start < cutoff:
            expected += [
                (case_eid, match_no, eid)
                for match_no, (_, eid) in enumerate([(0, case_eid), *candidates[:4]])
            ]
    assert sorted(matched_df.select("case_eid", "match_no", "eid").collect()) == sorted(
        expected
    )
