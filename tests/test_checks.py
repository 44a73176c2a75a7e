"""Test each data quality check with injected errors, since clean data alone cannot verify detection."""

from __future__ import annotations

from prodrome import FIBROSIS_STUDY
from prodrome.operators.cleaning import drop_leakage_columns
from prodrome.quality.datasets import (
    summarize_case_control,
    validate_case_control_summary,
    find_incomplete_cases,
    find_label_overlap,
    find_leaked_codes,
)
from prodrome.quality.inputs import find_varying_static_features

INVALID_ROWS = [
    ("CKD", "both", 1, "x_row"),
    ("CKD", "both", 1, "y_row"),
    ("CKD", "both", 0, "control"),
    ("MASH", "no history", 1, "y_row"),
    ("MASH", "both", 0, "control"),
    ("Crohns_Disease", "no diagnosis visit", 1, "x_row"),
    ("Fibrosis_of_Skin", "seen twice", 1, "x_row"),
    ("Fibrosis_of_Skin", "seen twice", 1, "y_row"),
    ("Fibrosis_of_Skin", "seen twice", 1, "y_row"),
]
SCHEMA = "target string, eid string, y_label int, record_type string"


def test_leaked_target_codes_are_detected_and_dropped(spark):
    rows = [
        ("1", "2001-01-01", 1, 1, 0),
        ("1", "2001-01-02", 1, 0, 0),
        ("", "2001-01-01", 1, 0, 2),
    ]
    visits = spark.createDataFrame(
        rows, "eid string, event_dt string, N182 int, I421 int, K50 int"
    )
    assert sorted(find_leaked_codes(visits).collect()) == [
        ("K50", "Crohns_Disease", 0, 0),
        ("N182", "CKD", 3, 1),
    ]
    assert find_leaked_codes(drop_leakage_columns(visits)).isEmpty()


def test_label_overlap_is_reported_only_within_same_dataset(spark):
    assert [
        tuple(row)
        for row in find_label_overlap(
            spark.createDataFrame(INVALID_ROWS, SCHEMA)
        ).collect()
    ] == [("CKD", "both", 2, 1)]


def test_incomplete_cases_include_patients_with_no_rows(spark):
    patients = ["both", "no history", "no diagnosis visit", "seen twice", "absent"]
    cohort = spark.createDataFrame(
        [(eid, "CKD") for eid in patients], "eid string, disease string"
    )
    findings = find_incomplete_cases(
        spark.createDataFrame(INVALID_ROWS, SCHEMA), cohort
    )
    assert dict(findings.select("eid", "status").collect()) == {
        "no history": "no_x_row",
        "absent": "no_x_row",
        "no diagnosis visit": "no_y_row",
        "seen twice": "several_y_rows",
    }


def test_validation_reports_violations_per_dataset(spark):
    headers = {
        **dict.fromkeys(FIBROSIS_STUDY.names, ["eid", "I421"]),
        "Cardiac_Fibrosis": ["eid", "I420", "N18"],
    }
    results = validate_case_control_summary(
        summarize_case_control(spark.createDataFrame(INVALID_ROWS, SCHEMA)), headers
    )
    assert {row["disease"]: tuple(row[4:]) for row in results.collect()} == {
        "CKD": (0, 1, 0, 0, 0, False),
        "Cardiac_Fibrosis": (2, 0, 0, 0, 0, False),
        "MASH": (0, 0, 1, 0, 0, False),
        "Pulmonary_fibrosis": (0, 0, 0, 0, 0, True),
        "SSc_Connective_Tissue": (0, 0, 0, 0, 0, True),
        "Crohns_Disease": (0, 0, 0, 1, 0, False),
        "Fibrosis_of_Skin": (0, 0, 0, 0, 1, True),
    }


def test_detects_static_features_with_changed_or_partially_missing_values(spark):
    values = {
        "changes": [1.0, 2.0],
        "lapses": [1.0, None],
        "zero": [0.0, -0.0],
        "unknown": [None, float("nan")],
    }
    rows = [
        (eid, "2001-01-01", value) for eid, pair in values.items() for value in pair
    ]
    findings = find_varying_static_features(
        spark.createDataFrame(rows, "eid string, event_dt string, `31.0.0` double")
    )
    assert sorted(findings.collect()) == [
        ("changes", "31.0.0", 2, 1.0, 2.0),
        ("lapses", "31.0.0", 2, 1.0, 1.0),
    ]
