"""Test how much data the dataset jobs read, and that read optimisations handle edge-case files and rows."""

from __future__ import annotations

import bz2
import gzip
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from prodrome import FIBROSIS_STUDY, InputError
from prodrome.catalog import QUERIES
from prodrome.definitions import get_sql_definition
from prodrome.operators.census import Census
from prodrome.plans.case_control import write_case_control
from prodrome.plans.study import rebuild_study
from prodrome.sources import csv_files
from prodrome.sources.tables import StudyTables, read_inputs
from tests.comparison import assert_same_rows, run_sql
from tests.worked_example import write_inputs

HEADER = b"eid,record_type\n"


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes a local Spark session has read from files so far."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def group_file_names_by_header(
    spark: SparkSession, path: Path
) -> dict[tuple[str, ...], list[str]]:
    parts_by_header = csv_files.group_parts_by_header(spark, str(path), "record_type")
    return {
        header: sorted(Path(part).name for part in paths)
        for header, paths in parts_by_header.items()
    }


@pytest.mark.parametrize("codec", ["none", "gzip"])
def test_header_detection_avoids_full_file_scans(spark, tmp_path, codec):
    df = spark.range(300_000, numPartitions=20).selectExpr(
        "sha2(string(id), 512) AS eid", "'control' AS record_type"
    )
    df.write.csv(str(tmp_path / "out"), header=True, compression=codec)
    parts = sorted((tmp_path / "out").glob("part-*"))
    bytes_before = get_bytes_read(spark)

    assert group_file_names_by_header(spark, tmp_path / "out") == {
        ("eid", "record_type"): [part.name for part in parts]
    }
    assert (
        0
        < get_bytes_read(spark) - bytes_before
        < sum(part.stat().st_size for part in parts) / 4
    )


@pytest.mark.parametrize("name", ["out", "_march, 100% é"])
def test_edge_case_part_files_are_grouped_by_header(spark, tmp_path, name):
    # Synthetic test files: padded and offset headers, an empty file and incomplete writes.
    files = {
        "plain.csv": HEADER + b"record_type,control\n,\n",
        "target=CKD/bare.csv": HEADER.strip(),
        "target=CKD/padded.csv": b'\xef\xbb\xbf eid ,"record_type"\r\np01,control\r\n',
        "target=CKD/deeper/late.csv.gz": gzip.compress(b"\nexported today\n" + HEADER),
        "target=MASH/wider.csv.bz2": bz2.compress(b"N182," + HEADER + HEADER),
        "target=MASH/empty.csv": b"",
        "target=MASH/next.csv._COPYING_": b"unfinished," + HEADER,
        "_temporary/hidden.csv": b"hidden," + HEADER,
    }
    input_dir = tmp_path / name
    for path, content in files.items():
        (input_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / path).write_bytes(content)

    assert group_file_names_by_header(spark, input_dir) == {
        ("eid", "record_type"): ["bare.csv", "late.csv.gz", "padded.csv", "plain.csv"],
        ("N182", "eid", "record_type"): ["wider.csv.bz2"],
    }
    assert group_file_names_by_header(spark, input_dir / "plain.csv") == {
        ("eid", "record_type"): ["plain.csv"]
    }


@pytest.mark.parametrize("n_whole", [0, 3])
def test_headerless_part_file_is_rejected_even_if_other_headers_match(
    spark, tmp_path, n_whole
):
    for part_no in range(n_whole):
        (tmp_path / f"part-{part_no}.csv").write_bytes(HEADER + HEADER)
    (tmp_path / "headless.csv").write_text("p01,control\n")
    with pytest.raises(
        InputError, match="1 files, such as .*headless.csv, have no header"
    ):
        group_file_names_by_header(spark, tmp_path)


def test_all_headers_are_detected_when_one_task_reads_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_files, "_TASK_PER_FILE", {"spark.sql.files.minPartitionNum": "1"}
    )
    (tmp_path / "long.csv").write_bytes(HEADER + b"p01,control\n")
    (tmp_path / "wide.csv").write_bytes(b"N182," + HEADER)
    assert sorted(group_file_names_by_header(spark, tmp_path).values()) == [
        ["long.csv"],
        ["wide.csv"],
    ]


def test_directory_without_part_files_has_no_headers(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    assert group_file_names_by_header(spark, tmp_path) == {}


def test_study_rebuild_computes_census_once_and_skips_it_on_rerun(
    spark, awkward_study, tmp_path
):
    table_names = "outcomes", "new_outcomes", "visits", "new_visits", "population"
    paths = *map(StudyTables(spark, awkward_study).path, table_names), str(tmp_path)
    expected = run_sql(awkward_study, get_sql_definition(QUERIES["study_rebuild"]))

    for expected_calls in (1, 0):
        with patch.object(Census, "take", wraps=Census.take) as take_spy:
            assert_same_rows(rebuild_study(spark, *paths), expected)
        assert take_spy.call_count == expected_calls


def test_census_is_scanned_only_for_role_sizing_role_join_and_report(
    spark, small_study, tmp_path
):
    tables = StudyTables(spark, small_study)
    n_scanned = spark.sparkContext.accumulator(0)
    census = Census.take(tables.outcomes, tables.visits)

    def count_scanned_rows(batches):
        for batch in batches:
            n_scanned.add(batch.num_rows)
            yield batch

    instrumented_census = replace(
        census, table=census.table.mapInArrow(count_scanned_rows, census.table.schema)
    )
    write_case_control(
        tables.outcomes, tables.visits, str(tmp_path), tables.spec, instrumented_census
    )

    assert n_scanned.value == 3 * census.table.count()


# These malformed IDs are synthetic test data.
@pytest.mark.parametrize("eid", ["p\n01", "p\r01"])
def test_id_with_line_break_is_preserved_on_write(spark, tmp_path, eid):
    outcomes_df = read_inputs(spark, *write_inputs(tmp_path), FIBROSIS_STUDY)[
        0
    ].replace("p01", eid)
    rows = [(patient_id, "2008-01-01", 1) for patient_id in (eid, eid, "", None)]
    visits_df = spark.createDataFrame(rows, "eid string, event_dt string, A010 int")

    written_df = write_case_control(
        outcomes_df, visits_df, str(tmp_path / "out"), FIBROSIS_STUDY
    )

    assert written_df.select("eid", "A010").collect() == [(eid, 1)] * 2 * len(
        FIBROSIS_STUDY.names
    )
