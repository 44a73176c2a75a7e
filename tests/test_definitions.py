"""Tests that each query with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from prodrome.catalog import QUERIES
from prodrome.definitions import get_sql_definition
from prodrome.operators.joins import BROADCAST_LIMIT_CONF
from prodrome.session import setting
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]

# Jobs whose query plans depend on the column count of production tables.
FULL_WIDTH_QUERIES = [
    "multiclass_dataset",
    "case_control_datasets",
    "enrich_static_features",
    "csv_visits_load",
    "multiclass_dataset_from_csv",
    "case_control_datasets_from_csv",
    "check_indicator_values",
    "patient_day_sequences",
    "matched_control_sets",
    "csv_rejected_lines",
    "code_communities",
]

# Reports that return rows even for empty input, and jobs that must write and read back an empty dataset.
EMPTY_INPUT_QUERIES = [
    "study_rebuild",
    "case_control_datasets_from_csv",
    "multiclass_dataset_refresh",
    "multiclass_run_report",
    "matched_control_sets",
    "dropped_rows_report",
    "code_list_leak_audit",
    "cumulative_incidence",
    "cohort_attrition",
    "record_type_summary",
    "input_profile",
    "check_indicator_values",
    "check_no_leakage",
    "check_patient_coverage",
    "outcome_code_agreement",
    "static_feature_profile",
    "static_feature_balance",
    "prediction_gap_sensitivity",
    "sequence_length_bias",
    "code_disease_association",
    "code_communities",
    "code_relevance_walk",
    "stream_eligible_cohort",
    "stream_case_control_rows",
]

# These queries cover every kind of lookup join: inner, left and semi; on IDs, codes and lists; batch and streaming.
SHUFFLE_JOIN_QUERIES = [
    "matched_control_sets",
    "case_control_datasets",
    "enrich_static_features",
    "multiclass_dataset_refresh",
    "multiclass_dataset_from_csv",
    "visit_sequences",
    "check_static_constant",
    "frequent_code_sets",
    "neighbour_feature_means",
    "stream_xy_rows",
    "stream_delivery_report",
]

CASES = [
    *((name, "awkward_study") for name in QUERIES_WITH_SQL),
    *((name, "small_study") for name in FULL_WIDTH_QUERIES),
    *((name, "empty_study") for name in EMPTY_INPUT_QUERIES),
]


def assert_matches_definition(spark, name: str, study: str) -> int:
    expected = run_sql(study, get_sql_definition(QUERIES[name]))
    assert_same_rows(QUERIES[name](spark, study), expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test case. Cases run concurrently because each is too small to use all cores."""
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, study): pool.submit(
                assert_matches_definition, spark, name, request.getfixturevalue(study)
            )
            for name, study in selected
        }
        pool.shutdown(cancel_futures=True)


def test_stream_enrichment_matches_sql_with_partial_population_broadcast(
    spark, awkward_study
):
    with setting(spark, BROADCAST_LIMIT_CONF, 8_000):
        assert_matches_definition(spark, "stream_enrich_visits", awkward_study)
