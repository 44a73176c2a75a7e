"""End-to-end tests for the dataset jobs, comparing output files with hand-computed results."""

from __future__ import annotations

import dataclasses
import logging

import pytest

from prodrome import FIBROSIS_STUDY, InputError, storage
from prodrome.operators.datasets import get_feature_columns
from prodrome.operators.sequences import visit_sequences
from prodrome.operators.timelines import Timelines
from prodrome.plans import deliveries, loading
from prodrome.plans.audits import audit_code_lists
from prodrome.plans.case_control import (
    LABEL_OVERLAP_DIR,
    audit_case_control,
    build_case_control,
    build_label_tables,
    validate_written_datasets,
)
from prodrome.plans.enrichment import enrich_visits, refresh_static_features
from prodrome.plans.multiclass import build_multiclass
from prodrome.session import setting
from prodrome.sources.csv_files import COMPRESSION_CONF
from prodrome.sources.tables import StudyTables, read_outcomes, read_visits
from tests.worked_example import (
    CASE_CONTROL_SUMMARY,
    MULTICLASS_HEADER,
    MULTICLASS_LINES,
    OUTCOMES,
    VISITS,
    read_csv_output,
    write_inputs,
)

CASE_CONTROL_HEADER = "eid,event_dt,y_label,record_type,A010,I421,K050,31.0.0"


def test_multiclass_output_and_reports_match_worked_example(spark, tmp_path):
    run = build_multiclass(spark, *write_inputs(tmp_path), str(tmp_path / "out"))

    assert read_csv_output(tmp_path / "out") == (MULTICLASS_HEADER, MULTICLASS_LINES)
    assert get_feature_columns(run.dataset) == ["A010", "I421", "K050", "31.0.0"]
    diseases = ["CKD", "Crohns_Disease", "Fibrosis_of_Skin", "Pulmonary_fibrosis"]
    assert sorted(
        run.patients_per_disease.collect(), key=lambda row: row["class_id"]
    ) == [
        (name, class_id, 1, int(name in diseases))
        for class_id, name in enumerate(FIBROSIS_STUDY.names)
    ]
    totals = run.record_types.filter("disease = 'all'").drop("disease").collect()
    assert sorted(map(tuple, totals)) == [
        ("all", 10, 4),
        ("x_row", 6, 4),
        ("y_row", 4, 3),
    ]


def test_rerun_overwrites_partial_output(spark, tmp_path):
    output = tmp_path / "out"
    (output / "_temporary").mkdir(parents=True)
    (output / "part-99999.csv").write_text("left,over\n1,")

    build_multiclass(spark, *write_inputs(tmp_path), str(output))

    assert read_csv_output(output) == (MULTICLASS_HEADER, MULTICLASS_LINES)


def test_empty_cohort_writes_header_only(spark, tmp_path):
    diagnosed_at_first_visit = (
        OUTCOMES.splitlines()[0] + "\np01,2008-01-01,1,0,0,0,0,0,0\n"
    )
    build_multiclass(
        spark, *write_inputs(tmp_path, diagnosed_at_first_visit), str(tmp_path / "out")
    )
    assert read_csv_output(tmp_path / "out") == (MULTICLASS_HEADER, [])


@pytest.mark.parametrize("job", [build_multiclass, build_case_control])
@pytest.mark.parametrize(
    ("outcomes", "visits", "message"),
    [
        (
            OUTCOMES.replace("CKD,Cardiac_Fibrosis", "a,b"),
            VISITS,
            "lacks required columns: CKD, Cardiac_Fibrosis",
        ),
        (
            OUTCOMES,
            VISITS.replace("event_dt", "day"),
            "lacks required columns: event_dt",
        ),
        (OUTCOMES, VISITS.replace("K050", " A010"), "more than once: a010"),
        (
            OUTCOMES,
            VISITS.replace("K050", "record_type"),
            "more than once: record_type",
        ),
    ],
    ids=["flags missing", "date missing", "name twice", "name of a label column"],
)
def test_invalid_input_schema_fails_before_write(
    spark, tmp_path, job, outcomes, visits, message
):
    with pytest.raises(InputError, match=message):
        job(spark, *write_inputs(tmp_path, outcomes, visits), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejects_output_path_overlapping_inputs(spark, tmp_path):
    with pytest.raises(InputError, match="overlaps"):
        build_multiclass(spark, *write_inputs(tmp_path), str(tmp_path))
    assert (tmp_path / "visits.csv").read_text() == VISITS


def test_rejects_output_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "thesis.txt").write_text("years of work")
    with pytest.raises(InputError, match="other than earlier output"):
        build_multiclass(spark, *write_inputs(tmp_path), str(tmp_path / "out"))
    assert (tmp_path / "out" / "thesis.txt").exists()


def test_time_of_day_is_used_only_when_enabled(spark, tmp_path):
    outcomes = OUTCOMES.splitlines()[0] + "\np01,2010-05-01 12:00:00,1,0,0,0,0,0,0\n"
    visits = (
        "eid,event_dt\np01,2010-5-1\np01,2010-05-01T12:00:00\np01,2010-05-01 12:00:01\n"
    )
    paths = *write_inputs(tmp_path, outcomes, visits), str(tmp_path / "out")
    assert build_multiclass(spark, *paths).dataset.isEmpty()

    dataset = build_multiclass(
        spark, *paths, dataclasses.replace(FIBROSIS_STUDY, keep_time_of_day=True)
    ).dataset

    record_types = dict(dataset.selectExpr("string(event_dt)", "record_type").collect())
    assert record_types == {
        "2010-05-01 00:00:00": "x_row",
        "2010-05-01 12:00:00": "y_row",
    }


def test_sequences_include_features_and_diagnosis_day_when_enabled(spark, tmp_path):
    outcomes, visits = write_inputs(tmp_path)
    timelines = Timelines(read_outcomes(spark, outcomes), read_visits(spark, visits))
    sequences = visit_sequences(timelines, ["31.0.0"], with_diagnosis_day=True)

    case_df = sequences.filter("target = 'CKD' AND eid = 'p01'").select(
        "seq_no", "codes", "`31.0.0`"
    )
    assert sorted(case_df.collect()) == [
        (1, "A010", 1),
        (2, "I421", 1),
        (3, "I421", 1),
        (4, "", 1),
    ]
    n_rows = dict(sequences.groupBy("target").count().collect())
    assert n_rows == {
        target: counts[2] for target, counts in CASE_CONTROL_SUMMARY.items()
    }


def test_case_control_job_writes_validates_and_warns(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        run = build_case_control(spark, *write_inputs(tmp_path), str(tmp_path / "out"))

    validation_results = {row["disease"]: row for row in run.validation.collect()}
    assert {
        name: tuple(row[1:4]) for name, row in validation_results.items()
    } == CASE_CONTROL_SUMMARY
    assert [name for name, row in validation_results.items() if not row["passed"]] == [
        "Fibrosis_of_Skin"
    ]
    assert validation_results["Crohns_Disease"]["n_several_y"] == 1
    assert "Skipped 2 patients" in caplog.text
    header, lines = read_csv_output(tmp_path / "out" / "target=CKD")
    assert header == CASE_CONTROL_HEADER
    assert lines[2:6] == [
        "p01,2009-01-01,1,x_row,0,1,0,1",
        "p01,2010-05-01,1,y_row,0,0,0,1",
        "p02,2011-03-03,0,control,1,0,0,0",
        "p02,2012-03-03,0,control,0,0,1,0",
    ]


def test_audit_uses_per_file_headers_and_writes_all_label_overlaps(spark, tmp_path):
    output = tmp_path / "out"
    run = build_case_control(spark, *write_inputs(tmp_path), str(output))
    conflicting_rows = "".join(
        f"control,q{n},2008-01-01,0\nx_row,q{n},2008-01-01,1\n" for n in range(30)
    )
    extra_parts = {
        "CKD": f"record_type,eid,event_dt,y_label\ncontrol,p01,2008-01-01,0\n{conflicting_rows}",
        "MASH": f"{CASE_CONTROL_HEADER},N182\np01,2008-01-01,0,control,1,0,0,1,1\n",
    }
    for target, text in extra_parts.items():
        (output / f"target={target}" / "part-appended.csv").write_text(text)

    audit_df = audit_case_control(spark, str(output))

    failed_df = audit_df.filter("n_both_labels + n_leaked_columns > 0").select(
        "disease", "n_leaked_columns", "passed"
    )
    assert sorted(failed_df.collect()) == [("CKD", 0, False), ("MASH", 1, False)]
    overlap_df = spark.read.parquet(str(output / LABEL_OVERLAP_DIR / "part-*")).select(
        "target", "eid"
    )
    assert set(overlap_df.collect()) == {
        ("CKD", "p01"),
        *(("CKD", f"q{n}") for n in range(30)),
    }
    assert (
        validate_written_datasets(run.datasets, str(output), FIBROSIS_STUDY)
        .filter("n_leaked_columns > 0")
        .count()
        == 1
    )


def test_code_list_audit_detects_leaked_column_in_single_part_file(spark, tmp_path):
    build_multiclass(spark, *write_inputs(tmp_path), str(tmp_path / "out"))
    (tmp_path / "out" / "part-appended.csv").write_text(
        f"N19,{MULTICLASS_HEADER}\n1,{MULTICLASS_LINES[0]}\n"
    )
    (tmp_path / "lists.csv").write_text(
        "list_name,disease,icd_code\nbroad,CKD,N19\nbroad,CKD,N18.2\n"
    )
    leaks = audit_code_lists(spark, str(tmp_path / "out"), str(tmp_path / "lists.csv"))
    assert leaks.collect() == [("broad", "CKD", "N19", 1, 0, 1, 1)]


# Synthetic records with too few or too many fields.
@pytest.mark.parametrize(
    "record", ["p02,2009-12-2", "p01,2008-02-02,1,0,0,0,0,1,5"], ids=["short", "long"]
)
def test_malformed_record_fails_before_write(spark, tmp_path, record):
    with pytest.raises(Exception, match=f"Malformed CSV record: {record}"):
        build_multiclass(
            spark,
            *write_inputs(tmp_path, visits=f"{VISITS}{record}\n"),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_enrichment_and_labelling_preserve_quoted_newlines(spark, tmp_path):
    note = "moved\np02,2001-01-01,1,0,0,0,0,0,x"
    (tmp_path / "population.csv").write_text(f'population_id,note\np01,"{note}"\n')
    outcomes, visits = write_inputs(tmp_path)
    enrich_visits(
        spark, visits, str(tmp_path / "population.csv"), str(tmp_path / "merged")
    )

    build_multiclass(spark, outcomes, str(tmp_path / "merged"), str(tmp_path / "out"))

    expected = [
        f"{line},{note if line.startswith('p01') else ''}" for line in MULTICLASS_LINES
    ]
    assert read_csv_output(tmp_path / "out") == (f"{MULTICLASS_HEADER},note", expected)


@pytest.mark.parametrize("job", [build_multiclass, build_case_control])
def test_job_logs_dropped_rows_and_cleans_up_temp_tables(
    spark, tmp_path, caplog, monkeypatch, job
):
    visits = "eid,event_dt\np01,2005-01-01 00:00:00\np01,2006-01-01 00:00:00\np01,soon\n,2005-01-01\n"
    # Use an isolated directory, since other applications may be writing to the session's shared folder.
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "shared"))
    with caplog.at_level(logging.WARNING):
        job(spark, *write_inputs(tmp_path, visits=visits), str(tmp_path / "out"))
    assert (
        "Scanned 4 rows of visits and lost 4" in caplog.text
        and "no rows" in caplog.text
    )
    assert (
        "extra_date_forms (timestamp, day_first, compact) would keep 2" in caplog.text
    )
    assert list((tmp_path / "shared").iterdir()) == []


def test_delivery_job_preserves_column_names_differing_only_by_case(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("eid,event_dt,A010\np01,2008-01-01,1\n")
    (tmp_path / "in" / "b.csv").write_text(
        "eid,event_dt,a010,31.0.0\np01,2009-01-01,1,NA\n"
    )
    inputs = write_inputs(tmp_path)[0], str(tmp_path / "in")

    result = deliveries.build_multiclass_from_files(
        spark, *inputs, str(tmp_path / "out")
    )

    assert read_csv_output(tmp_path / "out")[0].endswith(
        ",Fibrosis_of_Skin,A010,a010,31.0.0"
    )
    assert sorted(result.select("codes", "n_features", "n_filled").collect()) == [
        ("A010", 1, 1),
        ("a010", 2, 1),
    ]
    assert all("/out/part-" in file for file in result.inputFiles())


def test_rerun_removes_stale_rows_when_dataset_becomes_empty(spark, tmp_path):
    build_case_control(spark, *write_inputs(tmp_path), str(tmp_path / "out"))
    one_patient_without_history = (
        OUTCOMES.splitlines()[0] + "\np02,2011-03-03,0,0,1,0,0,0,0\n"
    )

    build_case_control(
        spark,
        *write_inputs(tmp_path, one_patient_without_history),
        str(tmp_path / "out"),
    )

    assert read_csv_output(tmp_path / "out" / "target=MASH") == (
        CASE_CONTROL_HEADER,
        [],
    )
    assert len(read_csv_output(tmp_path / "out" / "target=CKD")[1]) == 2


def test_label_column_is_named_after_disease(spark, tmp_path):
    build_label_tables(spark, write_inputs(tmp_path)[0], str(tmp_path / "out"))

    tables = {
        name: read_csv_output(tmp_path / "out" / f"target={name}")
        for name in FIBROSIS_STUDY.names
    }
    assert all(
        header == f"eid,event_dt,{name}" and len(lines) == 7
        for name, (header, lines) in tables.items()
    )
    assert tables["MASH"][1][:3] == [
        "p01,2010-05-01,0",
        "p02,2011-03-03,1",
        "p04,2008-06-06,0",
    ]


def test_delivery_jobs_trim_headers_and_quarantine_malformed_lines(spark, tmp_path):
    # The lines with too few or too many fields are synthetic.
    bad_lines = "p01,1990-01-01,1\n\np01,1990-01-01,1,0,0,0,0,1,9\n"
    visits = VISITS.replace("eid,event_dt,A010", " eid ,\tevent_dt, A010") + bad_lines
    inputs = write_inputs(tmp_path, OUTCOMES.replace("\n", "\r\n"), visits)

    deliveries.build_multiclass_from_files(spark, *inputs, str(tmp_path / "multiclass"))
    summary = deliveries.build_case_control_from_files(
        spark, *inputs, str(tmp_path / "case_control")
    )

    assert read_csv_output(tmp_path / "multiclass") == (
        MULTICLASS_HEADER,
        MULTICLASS_LINES,
    )
    assert {
        row["disease"]: tuple(row[1:4]) for row in summary.collect()
    } == CASE_CONTROL_SUMMARY
    assert (
        read_csv_output(tmp_path / "case_control" / "target=MASH")[0]
        == CASE_CONTROL_HEADER
    )
    rejected = spark.read.parquet(
        str(tmp_path / "multiclass" / "_quarantine" / "visits" / "rejected_lines")
    )
    assert sorted(
        map(tuple, rejected.select("line_no", "reason", "line_text").collect())
    ) == [
        (20, "short", "p01,1990-01-01,1"),
        (21, "blank", ""),
        (22, "long", "p01,1990-01-01,1,0,0,0,0,1,9"),
    ]


def test_multiclass_job_reads_loaded_tables(spark, tmp_path):
    outcomes, visits = write_inputs(tmp_path)
    loading.load_outcome_files(spark, outcomes, str(tmp_path / "outcomes"))
    loading.load_visit_files(spark, visits, str(tmp_path / "visits"))

    build_multiclass(
        spark,
        str(tmp_path / "outcomes"),
        str(tmp_path / "visits"),
        str(tmp_path / "out"),
    )

    header, lines = read_csv_output(tmp_path / "out")
    assert (header, [line.removesuffix(".0") for line in lines]) == (
        MULTICLASS_HEADER,
        MULTICLASS_LINES,
    )


def test_full_width_datasets_drop_only_target_code_columns(
    spark, small_study, tmp_path
):
    tables = StudyTables(spark, small_study)
    inputs = tables.unpacked("outcome_csv"), tables.unpacked("visit_csv")

    deliveries.build_multiclass_from_files(spark, *inputs, str(tmp_path))

    header, lines = read_csv_output(tmp_path)
    assert {len(line.split(",")) for line in (header, *lines)} == {2004}
    assert "6142.0.0" in header.split(",") and not set(header.split(",")) & set(
        FIBROSIS_STUDY.target_codes
    )


def test_enrichment_preserves_all_visits_and_reports_patient_coverage(spark, tmp_path):
    (tmp_path / "population.csv").write_text(
        "Population_ID,48.0.0,6142.0.1\np01,80.5,-7\np02,,1\np99,1,1\n"
    )
    paths = (
        write_inputs(tmp_path)[1],
        str(tmp_path / "population.csv"),
        str(tmp_path / "out"),
    )

    run = enrich_visits(spark, *paths, population_key="Population_ID")

    header, lines = read_csv_output(tmp_path / "out")
    assert header == VISITS.splitlines()[0] + ",48.0.0,6142.0.1"
    suffixes = {"p01": ",80.5,-7", "p02": ",,1"}
    assert lines == sorted(
        line + suffixes.get(line[:3], ",,") for line in VISITS.splitlines()[1:]
    )
    assert tuple(run.coverage.first()) == (8, 3, 2, 6, 1, False, False)


def test_enrichment_rejects_duplicate_population_keys(spark, tmp_path):
    (tmp_path / "population.csv").write_text("population_id,48.0.0\np01,1\np01,2\n")
    with pytest.raises(InputError, match="more than once"):
        enrich_visits(
            spark,
            write_inputs(tmp_path)[1],
            str(tmp_path / "population.csv"),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_static_feature_refresh_is_idempotent(spark, awkward_study, tmp_path):
    tables = StudyTables(spark, awkward_study)
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")

    assert not refresh_static_features(
        spark, tables.path("visits"), tables.path("population"), first_path
    ).isEmpty()
    assert refresh_static_features(
        spark, first_path, tables.path("population"), second_path
    ).isEmpty()

    refreshed = spark.read.parquet(second_path)
    assert (refreshed.dtypes, refreshed.count()) == (
        tables.visits.dtypes,
        tables.visits.count(),
    )


def test_compression_does_not_change_validation_results(spark, tmp_path):
    with setting(spark, COMPRESSION_CONF, "gzip"):
        run = build_case_control(spark, *write_inputs(tmp_path), str(tmp_path / "out"))
    assert {part.suffix for part in (tmp_path / "out").glob("*/part-*")} == {".gz"}
    assert {
        row["disease"]: row[1:4] for row in run.validation.collect()
    } == CASE_CONTROL_SUMMARY
