"""Tests that large datasets are written compressed, with the same contents and reports as uncompressed output."""

from __future__ import annotations

from pathlib import Path

import pytest

from prodrome.catalog import QUERIES
from prodrome.definitions import get_sql_definition
from prodrome.operators.census import CASE_CONTROL, MULTICLASS, Census
from prodrome.plans import case_control, deliveries, study
from prodrome.session import setting
from prodrome.sources import csv_files
from prodrome.sources.tables import StudyTables, read_inputs
from prodrome.spec import FIBROSIS_STUDY
from tests.comparison import assert_same_rows, run_sql
from tests.worked_example import CASE_CONTROL_SUMMARY, MULTICLASS_LINES, write_inputs


@pytest.fixture
def every_dataset_is_large(monkeypatch) -> None:
    monkeypatch.setattr(csv_files, "_MOST_PLAIN_CELLS", 10)


def get_part_suffixes(output_dir: Path) -> set[str]:
    return {part.suffix for part in output_dir.rglob("part-*.csv*")}


def test_census_predicts_output_row_count(spark, tmp_path):
    census = Census.take(*read_inputs(spark, *write_inputs(tmp_path), FIBROSIS_STUDY))
    assert census.n_dataset_rows(MULTICLASS) == len(MULTICLASS_LINES)
    assert census.n_dataset_rows(CASE_CONTROL) == sum(
        counts[2] for counts in CASE_CONTROL_SUMMARY.values()
    )


def test_rebuild_study_compresses_large_datasets(
    spark, awkward_study, every_dataset_is_large, tmp_path
):
    inputs = map(
        StudyTables(spark, awkward_study).path,
        "outcomes new_outcomes visits new_visits population".split(),
    )

    inventory = study.rebuild_study(spark, *inputs, str(tmp_path))

    assert (
        get_part_suffixes(tmp_path / "multiclass")
        == get_part_suffixes(tmp_path / "case_control")
        == {".gz"}
    )
    assert_same_rows(
        inventory, run_sql(awkward_study, get_sql_definition(QUERIES["study_rebuild"]))
    )


def test_configured_codec_overrides_size_threshold(
    spark, every_dataset_is_large, tmp_path
):
    with setting(spark, csv_files.COMPRESSION_CONF, "none"):
        csv_files.write_csv(spark.range(100), str(tmp_path), n_rows=100)
    assert get_part_suffixes(tmp_path) == {".csv"}


def test_large_case_control_datasets_compress_well_below_one_byte_per_cell(
    spark, tmp_path
):
    n_visits, n_codes = 60_000, 100
    outcomes, _ = read_inputs(spark, *write_inputs(tmp_path), FIBROSIS_STUDY)
    code_exprs = (
        f"tinyint(id % {n_codes} = {code}) AS A{code:03d}" for code in range(n_codes)
    )
    visits = spark.range(n_visits).selectExpr(
        "'p01' AS eid", "'2008-01-01' AS event_dt", *code_exprs
    )

    output_df = case_control.write_case_control(
        outcomes, visits, str(tmp_path / "out"), FIBROSIS_STUDY
    )

    n_rows = n_visits * len(FIBROSIS_STUDY.names)
    assert output_df.selectExpr("count(*)", "sum(A099)").first() == (
        n_rows,
        n_rows // n_codes,
    )
    assert (
        sum(part.stat().st_size for part in (tmp_path / "out").rglob("part-*"))
        < n_rows * n_codes / 5
    )


def test_validation_reads_rows_and_headers_from_compressed_part_files(
    spark, every_dataset_is_large, tmp_path
):
    output = tmp_path / "out"
    run = case_control.build_case_control(spark, *write_inputs(tmp_path), str(output))
    assert get_part_suffixes(output) == {".gz"}
    assert {
        row["disease"]: row[1:4] for row in run.validation.collect()
    } == CASE_CONTROL_SUMMARY

    invalid_df = spark.sql(
        "SELECT 'p01' eid, '2008-01-01' event_dt, 0 y_label, 'control' record_type, 1 N182"
    )
    invalid_df.write.csv(
        str(output / "target=CKD"), "append", compression="gzip", header=True
    )

    audit_df = case_control.audit_case_control(spark, str(output)).filter(
        "disease = 'CKD'"
    )
    assert audit_df.select("n_leaked_columns", "n_both_labels", "passed").first() == (
        1,
        1,
        False,
    )


def test_large_datasets_from_deliveries_are_compressed(
    spark, every_dataset_is_large, tmp_path
):
    inputs = write_inputs(tmp_path)

    summary = deliveries.build_case_control_from_files(
        spark, *inputs, str(tmp_path / "case_control")
    )
    multiclass_df = deliveries.build_multiclass_from_files(
        spark, *inputs, str(tmp_path / "multiclass")
    )

    assert (
        get_part_suffixes(tmp_path / "multiclass")
        == get_part_suffixes(tmp_path / "case_control")
        == {".gz"}
    )
    assert {
        row["disease"]: row[1:4] for row in summary.collect()
    } == CASE_CONTROL_SUMMARY
    assert multiclass_df.count() == len(MULTICLASS_LINES)
