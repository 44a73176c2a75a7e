"""Tests for the CLI, using synthetic patients from the worked example."""

from __future__ import annotations

import json

import pytest

from prodrome import cli
from prodrome.sources.versioned import VersionedTable
from tests.worked_example import (
    MULTICLASS_LINES,
    OUTCOMES,
    VISITS,
    read_csv_output,
    write_inputs,
)

OUTCOME_HEADER = OUTCOMES.splitlines()[0]


def run(command: str, **options: object) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_multiclass_accepts_custom_study_spec(spark, tmp_path):
    study = {
        "diseases": {"MASH": ["A01.0"], "CKD": ["K05.0", "N18"]},
        "extra_date_forms": ["day_first"],
    }
    (tmp_path / "study.json").write_text(json.dumps(study))
    outcomes, visits = write_inputs(
        tmp_path, "eid,event_dt,CKD,MASH\np05,01/01/2014,1,0\n"
    )

    run(
        "multiclass",
        outcomes=outcomes,
        visits=visits,
        output=tmp_path / "out",
        spec=tmp_path / "study.json",
    )

    header, lines = read_csv_output(tmp_path / "out")
    assert header.endswith(",class_id,MASH,CKD,I420,I421,31.0.0")
    assert lines[1] == "p05,2014-01-01,2014-01-01,2012-01-01,y_row,CKD,1,0,1,0,0,-7"


def test_exits_with_error_message_on_missing_columns(spark, tmp_path):
    outcomes, _ = write_inputs(tmp_path, "eid,event_dt\n")
    with pytest.raises(SystemExit, match="lacks required columns: CKD"):
        run("label-tables", outcomes=outcomes, output=tmp_path / "out")


def test_lists_and_runs_queries(spark, awkward_study, capsys):
    run("list")
    run("query", name="cohort_attrition", data_dir=awkward_study)
    stdout = capsys.readouterr().out
    assert "cohort_attrition" in stdout and "with_history" in stdout


def test_query_reads_csv_directory(spark, tmp_path):
    (tmp_path / "study").mkdir()
    write_inputs(
        tmp_path / "study",
        visits=VISITS.replace("p01,2008-01-01,1,", "p01,2008-01-01,1.0,"),
    )

    run(
        "query",
        name="dataset_preview",
        data_dir=tmp_path / "study",
        output=tmp_path / "preview",
    )

    preview = spark.read.parquet(str(tmp_path / "preview")).orderBy("row_no")
    assert [row["codes"] for row in preview.take(4)] == ["A010", "I421", "I421", ""]


def test_stream_frozen_labels_incoming_csv_visits(spark, tmp_path):
    outcomes, visits = write_inputs(tmp_path)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "monday.csv").write_text(VISITS)
    stream_options = {"visit_inbox": tmp_path / "inbox", "visit_schema": visits}

    run(
        "stream-frozen",
        result="multiclass",
        outcomes=outcomes,
        visits=visits,
        store=tmp_path / "store",
        **stream_options,
    )

    stored = spark.read.parquet(str(tmp_path / "store" / "result")).drop("micro_batch")
    assert (
        sorted(row[0] for row in stored.selectExpr("to_csv(struct(*))").collect())
        == MULTICLASS_LINES
    )


def test_upsert_cohort_uses_row_seq_from_delivery(spark, tmp_path):
    outcomes, visits = write_inputs(tmp_path)
    (tmp_path / "later").mkdir()
    tied_outcomes = f"row_seq,{OUTCOME_HEADER}\n10,p01,2009-06-01,0,1,0,0,0,0,0\n9,p01,2009-06-01,0,0,1,0,0,0,0\n"
    updates = write_inputs(
        tmp_path / "later", tied_outcomes, "eid,event_dt\np02,2001-01-01\n"
    )
    store = str(tmp_path / "store")

    run(
        "upsert-cohort",
        outcomes=outcomes,
        visits=visits,
        new_outcomes=updates[0],
        new_visits=updates[1],
        store=store,
    )

    diseases = dict(
        VersionedTable(spark, f"{store}/cohort")
        .read()
        .select("eid", "disease")
        .collect()
    )
    assert (diseases["p01"], diseases["p02"], len(diseases)) == ("MASH", "MASH", 5)


def test_builds_graph_and_trains_model_from_csv(spark, tmp_path):
    outcomes, visits = write_inputs(
        tmp_path, visits=VISITS.replace("p05,2012-01-01,1", "p05,2012-01-01,0")
    )

    run("graph", outcomes=outcomes, visits=visits, output=tmp_path / "graph")
    run(
        "train",
        model="logistic",
        outcomes=outcomes,
        visits=visits,
        output=tmp_path / "models",
    )

    patients, codes = (
        spark.read.parquet(str(tmp_path / "graph" / nodes))
        for nodes in ("patients", "codes")
    )
    assert sorted(patients.drop("disease").collect()) == [
        ("p01", 0, 2),
        ("p04", 5, 1),
        ("p05", 6, 0),
        ("p07", 3, 1),
    ]
    assert sorted(codes.collect()) == [(0, "A010", 2), (1, "I421", 1), (2, "K050", 1)]
    saved = json.loads((tmp_path / "models" / "models.json").read_text())
    assert (saved["inputs"]["codes"], saved["inputs"]["static"]) == (
        ["A010", "I421", "K050"],
        ["31.0.0"],
    )


def test_screen_scores_new_patients_with_saved_models(spark, tmp_path):
    outcomes, visits = write_inputs(tmp_path)
    run(
        "train",
        model="screening",
        outcomes=outcomes,
        visits=visits,
        output=tmp_path / "models",
    )
    write_inputs(tmp_path, visits=VISITS.replace("p11", "p12"))

    run(
        "screen",
        models=tmp_path / "models",
        outcomes=outcomes,
        visits=visits,
        output=tmp_path / "later",
    )

    training_scores = (
        spark.read.parquet(str(tmp_path / "models" / "scores"))
        .replace("p11", "p12")
        .collect()
    )
    assert (
        sorted(spark.read.parquet(str(tmp_path / "later")).collect())
        == sorted(training_scores)
        != []
    )


def test_query_accepts_custom_spec_and_population_key(spark, tmp_path):
    (study := tmp_path / "study").mkdir()
    write_inputs(
        study, "eid,event_dt,Gout,Asthma\np01,2010-01-01,1,0\np02,2015-01-01,0,1\n"
    )
    (study / "population.csv").write_text("Population_ID,31.0.0\np01,1\np02,4\n")
    (tmp_path / "spec.json").write_text(
        json.dumps({"diseases": {"Gout": ["A01.0"], "Asthma": ["J45.9"]}})
    )
    options = {
        "data_dir": study,
        "spec": tmp_path / "spec.json",
        "population_key": "Population_ID",
    }

    def run_query(name: str, *columns: str) -> list:
        run("query", name=name, output=tmp_path / name, **options)
        return sorted(
            spark.read.parquet(str(tmp_path / name)).select(*columns).collect()
        )

    assert run_query("early_target_codes", "eid", "code_disease") == [
        ("p01", "Gout"),
        ("p02", "Gout"),
    ]
    assert run_query("static_feature_balance", "target", "case_mean") == [
        ("Asthma", 4),
        ("Gout", 1),
    ]
    assert run_query("case_control_validation", "disease", "n_cases") == [
        ("Asthma", 1),
        ("Gout", 1),
    ]


def test_error_message_includes_malformed_record(spark, tmp_path):
    outcomes, visits = write_inputs(tmp_path, visits=VISITS + "p02,2009-12-2\n")
    with pytest.raises(SystemExit, match="too few or too many cells: p02,2009-12-2"):
        run("multiclass", outcomes=outcomes, visits=visits, output=tmp_path / "out")
