"""Test statistics, graph queries and data quality checks against hand-computed results for synthetic patients.

In the first study, the patient histories are a: A1 and B2; b: A1; c: B2 and C3. Patient d has no
history, and e has no valid outcome. The study includes a duplicate visit and visits on or after
the diagnosis date to verify that each query includes or excludes them correctly.
"""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from prodrome import FIBROSIS_STUDY
from prodrome.catalog import QUERIES
from prodrome.session import map_concurrently
from tests.comparison import assert_same_rows

CODES = ["A1", "B2", "C3", "D4", "E5", "N182", "K746"]
OTHER_DISEASES = [name for name in FIBROSIS_STUDY.names if name not in ("CKD", "MASH")]
day = datetime.date.fromisoformat

OUTCOMES = [
    ("a", "2012-01-01", "CKD"),
    ("a", "2012-01-11", "MASH"),
    ("a", "2013-01-01", "MASH"),
    ("b", "2012-07-01", "CKD"),
    ("b", "2012-07-01", "MASH"),
    ("c", "2019-06-01", "MASH"),
    ("c", "2019-06-21", "CKD MASH"),
    ("d", "2010-05-05", "MASH"),
    ("", "2010-01-01", "CKD"),
    ("e", "soon", "CKD"),
]
# Days from each history visit to diagnosis: 730, 730 and 30 for a; 365 for b; 2,922 and 1 for c.
VISITS = [
    ("a", "2010-01-01", {"A1": 1, "B2": 1}),
    ("a", "2010-01-01", {"A1": 1, "B2": 1}),
    ("a", "2011-12-02", {"A1": 1, "N182": 1}),
    ("a", "2012-01-01", {"C3": 1, "N182": 1}),
    ("b", "2011-07-02", {"A1": 1}),
    ("b", "2013-01-01", {"B2": 1}),
    ("c", "2011-06-01", {}),
    ("c", "2019-05-31", {"B2": 1, "C3": 1}),
    ("d", "2010-05-05", {"B2": 2}),
    ("e", "2011-01-01", {"K746": 1}),
    ("e", "01/02/2011", {"A1": 1}),
    (None, "2011", {"A1": None}),
]
POPULATION = {
    "population_id": ["a", "b", "c", "d"],
    "f_31_0_0": [1.0, 3.0, 6.0, 2.0],
    "f_48_10_0": [5.0, None, None, None],
    "f_48_2_1": [7.0, math.nan, None, None],
    "f_48_2_0": [None, -7.0, None, None],
}
CODE_LISTS = {
    "list_name": ["main", "main", "main", "broad", "broad", "broad"],
    "disease": ["CKD", "CKD", "MASH", "CKD", "MASH", "CKD"],
    "icd_code": ["N18.2", "N182", "k74.6", "A1", "A.1", "N18.2"],
}

# Second study: (disease, history codes) for each patient, with one code per visit.
GROUPS = [
    *[("CKD", "A1 B2 C3")] * 4,
    ("CKD", "A1 B2"),
    ("CKD", "N182"),
    ("CKD", "K746"),
    *[("MASH", "D4 E5")] * 3,
]

# Each random walk iteration updates the probability mass on code nodes from m to 0.85 * (1 - m).
MASS_ON_CODES = 0.85 / 1.85 * (1 - 0.85**20)
# Each label propagation iteration moves patient c's scores 25% of the way towards patient a's.
REMAINING = 0.75**10

# Query name -> (study name, filter predicate for the result, expected rows).
EXPECTED = {
    "population_field_values": (
        "first",
        "true",
        [
            *((eid, 31, 0, 0, value, 1) for eid, value in zip("abcd", [1, 3, 6, 2])),
            ("a", 48, 2, 1, 7, 2),
            ("b", 48, 2, 0, -7, 1),
        ],
    ),
    "static_feature_profile": (
        "first",
        "true",
        [
            ("f_31_0_0", 4, 0, 0, 1, 6, 3, math.sqrt(14 / 3)),
            ("f_48_10_0", 1, 3, 0, 5, 5, 5, None),
            ("f_48_2_1", 1, 3, 0, 7, 7, 7, None),
            ("f_48_2_0", 1, 3, 1, -7, -7, -7, None),
        ],
    ),
    "static_feature_balance": (
        "first",
        "feature = 'f_31_0_0' OR (target, feature) = ('CKD', 'f_48_2_1')",
        [
            ("CKD", "f_31_0_0", 2, 2, 2, 4, -2 / math.sqrt((2 + 8) / 2)),
            ("CKD", "f_48_2_1", 1, 0, 7, None, None),
            ("MASH", "f_31_0_0", 1, 2, 6, 2, None),
            *((disease, "f_31_0_0", 0, 4, None, 3, None) for disease in OTHER_DISEASES),
        ],
    ),
    "patient_history_summary": (
        "first",
        "true",
        [
            ("a", "CKD", 3, 2, 2, 730, 30, 700, 1),
            ("b", "CKD", 1, 1, 1, 365, 365, None, 1),
            ("c", "MASH", 2, 2, 2, 2922, 1, 2921, 1),
        ],
    ),
    "prediction_gap_sensitivity": (
        "first",
        "true",
        [
            *(
                ("CKD", *row)
                for row in [
                    (0, 2, 4, 0),
                    (30, 2, 3, 0),
                    (180, 2, 3, 0),
                    (365, 1, 2, 1),
                    (730, 0, 0, 2),
                ]
            ),
            ("MASH", 0, 1, 2, 0),
            *(("MASH", gap, 1, 1, 0) for gap in (30, 180, 365, 730)),
            *(
                (disease, gap, 0, 0, 0)
                for disease in OTHER_DISEASES
                for gap in (0, 30, 180, 365, 730)
            ),
        ],
    ),
    "sequence_length_bias": (
        "first",
        "true",
        [
            ("CKD", 2, 2, 2, 1.5, 3 / 8),
            ("MASH", 1, 2, 2, 3, 3 / 4),
            *((disease, 0, 4, None, 2, None) for disease in OTHER_DISEASES),
        ],
    ),
    "disease_transitions": (
        "first",
        "true",
        [("CKD", "MASH", 1, 0.5, 10), ("MASH", "CKD", 1, 0.5, 20)],
    ),
    "incidence_by_year": (
        "first",
        "true",
        [(2012, "CKD", 2, 4, 500), (2019, "MASH", 1, 2, 500)],
    ),
    "cumulative_incidence": (
        "first",
        "cause IN ('CKD', 'MASH') AND follow_up_years IN (1, 2, 8, 9)",
        [
            *(
                ("CKD", *row)
                for row in [
                    (1, 3, 1, 1 / 3),
                    (2, 2, 2, 2 / 3),
                    (8, 1, 2, 2 / 3),
                    (9, 0, 2, 2 / 3),
                ]
            ),
            *(
                ("MASH", *row)
                for row in [(1, 3, 0, 0), (2, 2, 0, 0), (8, 1, 0, 0), (9, 0, 1, 1 / 3)]
            ),
        ],
    ),
    "code_disease_association": (
        "first",
        "target IN ('CKD', 'MASH') AND code < 'D' OR code = 'B2'",
        [
            *(
                ("CKD", *row)
                for row in [
                    ("A1", 2, 0, 0, 2, 25),
                    ("B2", 1, 1, 1, 1, 1),
                    ("C3", 0, 2, 1, 1, 0.2),
                ]
            ),
            *(
                ("MASH", *row)
                for row in [
                    ("A1", 0, 1, 2, 0, 1 / 15),
                    ("B2", 1, 0, 2, 0, 0.6),
                    ("C3", 1, 0, 1, 1, 3),
                ]
            ),
            *((disease, "B2", 0, 0, 3, 1, 3 / 7) for disease in OTHER_DISEASES),
        ],
    ),
    "code_lead_times": (
        "first",
        "true",
        [
            ("CKD", 1, "A1", 2, 2, 1),
            *(("CKD", 2, code, 1, 1, 1) for code in ("A1", "B2")),
            *(("MASH", 1, code, 1, 1, 1) for code in ("B2", "C3")),
        ],
    ),
    "code_transitions": (
        "first",
        "true",
        [("CKD", "A1", "A1", 1, 1), ("CKD", "B2", "A1", 1, 1)],
    ),
    "frequent_code_sets": (
        "second",
        "true",
        [
            ("CKD", "A1,B2", 2, 5, 5 / 7),
            ("CKD", "A1,C3", 2, 4, 4 / 7),
            ("CKD", "B2,C3", 2, 4, 4 / 7),
            ("CKD", "A1,B2,C3", 3, 4, 4 / 7),
        ],
    ),
    "normalize_icd_codes": (
        "first",
        "true",
        [
            ("main", "CKD", "N182", 2, True),
            ("main", "MASH", "k746", 1, False),
            *(
                ("broad", *entry, 1, True)
                for entry in [("CKD", "A1"), ("MASH", "A1"), ("CKD", "N182")]
            ),
        ],
    ),
    "code_list_comparison": (
        "first",
        "true",
        [("main", 2, 1, 1, 1, 0), ("broad", 2, 2, 4, 2, 2)],
    ),
    "code_list_leak_audit": (
        "first",
        "true",
        [("broad", "CKD", "A1", 4, 0, 2, 2), ("broad", "MASH", "A1", 4, 0, 2, 0)],
    ),
    "patient_code_edges": (
        "first",
        "true",
        [
            ("a", "A1", 3, day("2010-01-01"), day("2011-12-02")),
            ("a", "B2", 2, day("2010-01-01"), day("2010-01-01")),
            ("b", "A1", 1, day("2011-07-02"), day("2011-07-02")),
            *(
                ("c", code, 1, day("2019-05-31"), day("2019-05-31"))
                for code in ("B2", "C3")
            ),
        ],
    ),
    "neighbour_feature_means": (
        "first",
        "true",
        [
            ("a", "f_31_0_0", 1, (2 + 3.5) / 2),
            ("b", "f_31_0_0", 3, 2),
            ("c", "f_31_0_0", 6, (3.5 + 6) / 2),
        ],
    ),
    "code_cooccurrence_edges": (
        "first",
        "true",
        [("A1", "B2", 1, 2, 1 / 3, 3 / 4), ("B2", "C3", 1, 1, 1 / 2, 3 / 2)],
    ),
    # The pairwise lift between A1, B2 and C3 is exactly 2.
    "code_communities": (
        "second",
        "true",
        [
            ("A1", "A1", 3),
            ("B2", "A1", 3),
            ("C3", "A1", 3),
            ("D4", "D4", 2),
            ("E5", "D4", 2),
        ],
    ),
    "code_relevance_walk": (
        "second",
        "disease = 'MASH'",
        [
            ("MASH", code, MASS_ON_CODES / 2 if code in ("D4", "E5") else 0)
            for code in CODES[:5]
        ],
    ),
    "label_propagation": (
        "first",
        "true",
        [
            ("c", "CKD", 1 - 6 / 7 * REMAINING),
            *(("c", disease, REMAINING / 7) for disease in ["MASH", *OTHER_DISEASES]),
        ],
    ),
    "input_profile": (
        "first",
        "true",
        [
            ("outcomes", 10, 1, 1, 8, 4, 7, day("2010-05-05"), day("2019-06-21"), 3),
            ("visits", 12, 1, 1, 10, 5, 9, day("2010-01-01"), day("2019-05-31"), 4),
            *(
                (table, 0, 0, 0, 0, 0, 0, None, None, 0)
                for table in ("new_outcomes", "new_visits")
            ),
        ],
    ),
    "dropped_rows_report": (
        "first",
        "job = 'multiclass' OR fate = 'used'",
        [
            *(
                ("multiclass", table, "no_eid", 1, 0)
                for table in ("outcomes", "visits")
            ),
            *(
                ("multiclass", "outcomes", *row)
                for row in [("bad_date", 1, 1), ("not_index_row", 4, 3)]
            ),
            ("multiclass", "outcomes", "used", 4, 4),
            *(
                ("multiclass", "visits", reason, 1, 1)
                for reason in ("other_date_form", "no_outcome", "no_history")
            ),
            *(
                ("multiclass", "visits", *row)
                for row in [("after_diagnosis", 1, 1), ("used", 7, 3)]
            ),
            *(
                ("case_control", *row)
                for row in [("outcomes", "used", 4, 4), ("visits", "used", 9, 4)]
            ),
        ],
    ),
    "recover_visit_dates": (
        "first",
        "true",
        [
            ("01/02/2011", "day_first", day("2011-02-01"), 1),
            ("2011", "unreadable", None, 1),
        ],
    ),
    "check_indicator_values": (
        "first",
        "source_table = 'visits' AND code NOT IN ('E5', 'K746')",
        [
            ("visits", "A1", 6, 5, 1, 0, False),
            ("visits", "B2", 7, 4, 0, 1, False),
            ("visits", "D4", 12, 0, 0, 0, True),
            *(("visits", code, 10, 2, 0, 0, True) for code in ("C3", "N182")),
        ],
    ),
    "same_day_outcome_conflicts": (
        "first",
        "true",
        [("b", day("2012-07-01"), 2, 2, "CKD", True)],
    ),
    "early_target_codes": (
        "first",
        "true",
        [("a", "CKD", "CKD", day("2011-12-02"), 30, 1)],
    ),
    "outcome_code_agreement": (
        "first",
        "true",
        [
            ("CKD", 1, 0, 2, 1),
            ("MASH", 0, 1, 5, 1),
            *((disease, 0, 0, 0, 0) for disease in OTHER_DISEASES),
        ],
    ),
}


def write_tables(folder: Path, outcomes: list[tuple], visits: list[tuple]) -> str:
    outcome_rows = [
        {"row_seq": row_seq, "eid": eid, "event_dt": date}
        | {
            name.lower(): str(int(name in diseases.split()))
            for name in FIBROSIS_STUDY.names
        }
        for row_seq, (eid, date, diseases) in enumerate(outcomes)
    ]
    visit_rows = [
        {"eid": eid, "event_dt": date, "f_31_0_0": 0.0}
        | {code.lower(): indicators.get(code, 0) for code in CODES}
        for eid, date, indicators in visits
    ]
    tables = {
        "outcomes": pa.Table.from_pylist(outcome_rows),
        "visits": pa.Table.from_pylist(visit_rows),
    }
    tables |= {f"new_{name}": table[:0] for name, table in tables.items()}
    for name, table in (
        tables
        | {"population": pa.table(POPULATION), "disease_codes": pa.table(CODE_LISTS)}
    ).items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, pa.Table]:
    outcomes = [
        (str(n), "2015-01-01", disease) for n, (disease, _) in enumerate(GROUPS)
    ]
    visits = [
        (str(n), "2014-01-01", {code: 1})
        for n, (_, codes) in enumerate(GROUPS)
        for code in codes.split() * 2
    ]
    studies = {
        "first": write_tables(tmp_path_factory.mktemp("first"), OUTCOMES, VISITS),
        "second": write_tables(tmp_path_factory.mktemp("second"), outcomes, visits),
    }

    def run_query(name: str) -> pa.Table:
        study, predicate, _ = EXPECTED[name]
        return QUERIES[name](spark, studies[study]).filter(predicate).toArrow()

    return dict(zip(EXPECTED, map_concurrently(spark, run_query, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    actual = results[name]
    expected = [
        dict(zip(actual.column_names, row, strict=True)) for row in EXPECTED[name][2]
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))
