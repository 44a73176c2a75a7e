"""Property-based tests that compare the datasets with a row-by-row reference implementation on small inputs."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from prodrome import Disease, StudySpec
from prodrome.operators import cohort, datasets
from prodrome.operators.joins import Lookup

SPEC = StudySpec((Disease("Ash", ("A1",)), Disease("Birch", ()), Disease("Cedar", ())))
DAYS = {
    "2001-1-9": 9,
    "2001-01-09": 9,
    "2001-01-10": 10,
    "2001-1-11": 11,
    "2001-01-32": None,
    None: None,
}

keys = st.tuples(
    st.sampled_from(["1", "01", "2", "3", "", None]), st.sampled_from(list(DAYS))
)
flags = st.sampled_from(
    [(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (0, 0, 0), (-1, 1, 1), (0, 2, 0)]
)


def expected_rows(outcomes: list, visits: list) -> Counter:
    valid_visits = [
        (eid, DAYS[event_dt]) for eid, event_dt in visits if eid and DAYS[event_dt]
    ]
    row_counts = Counter()
    for eid, day in valid_visits:
        patient_outcomes = [
            (DAYS[event_dt], row_seq, row_flags)
            for row_seq, ((row_eid, event_dt), row_flags) in enumerate(outcomes)
            if row_eid == eid
        ]
        diagnosis_day, _, row_flags = min(
            (row for row in patient_outcomes if row[0]), default=(None, None, ())
        )
        if sum(row_flags) != 1:
            continue
        for class_id, target in enumerate(SPEC.names):
            if class_id != row_flags.index(max(row_flags)):
                row_counts[target, eid, day, "control"] += 1
            elif day <= diagnosis_day and any(
                row_eid == eid and row_day < diagnosis_day
                for row_eid, row_day in valid_visits
            ):
                row_counts[
                    target, eid, day, "x_row" if day < diagnosis_day else "y_row"
                ] += 1
    return row_counts


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    outcomes=st.lists(st.tuples(keys, flags), min_size=6, max_size=14),
    visits=st.lists(keys, min_size=15, max_size=40),
    n_partitions=st.integers(1, 5),
)
def test_datasets_match_reference_under_any_partitioning(
    spark, outcomes, visits, n_partitions
):
    outcome_rows = [
        (row_seq, *key, *row_flags) for row_seq, (key, row_flags) in enumerate(outcomes)
    ]
    outcome_schema = (
        "row_seq long, eid string, event_dt string, Ash int, Birch int, Cedar int"
    )
    outcomes_df = spark.createDataFrame(outcome_rows, outcome_schema).repartition(
        n_partitions
    )
    visits_df = spark.createDataFrame(
        visits, "eid string, event_dt string"
    ).repartition(n_partitions)
    cohort_lookup = Lookup.build(
        cohort.build_eligible_cohort(outcomes_df, visits_df, SPEC)
    )
    roles_lookup = Lookup.build(
        datasets.build_patient_roles(outcomes_df, visits_df, SPEC)
    )

    def count_rows(df, label_col: str) -> Counter:
        return Counter(
            map(
                tuple,
                df.selectExpr(
                    label_col, "eid", "day(event_dt)", "record_type"
                ).collect(),
            )
        )

    expected = expected_rows(outcomes, visits)
    assert (
        count_rows(
            datasets.build_case_control_rows(visits_df, roles_lookup, SPEC), "target"
        )
        == expected
    )
    expected_cases = Counter(
        {row: count for row, count in expected.items() if row[3] != "control"}
    )
    assert (
        count_rows(datasets.multiclass_rows(visits_df, cohort_lookup, SPEC), "disease")
        == expected_cases
    )
