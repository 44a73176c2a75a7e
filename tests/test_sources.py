"""Tests for readers and writers. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from prodrome import FIBROSIS_STUDY, InputError
from prodrome.functions.cells import to_standard_csv
from prodrome.operators.cohort import assign_disease
from prodrome.plans.loading import load_population, load_visit_files
from prodrome.session import setting
from prodrome.sources import csv_files
from prodrome.sources.csv_files import (
    to_csv_text,
    read_written_csv,
    scan_csv,
    write_csv,
    write_joined_csv,
)
from prodrome.sources.deliveries import QUARANTINE_DIR, Delivery
from prodrome.sources.lines import read_lines, unpack_lines
from prodrome.sources.tables import read_outcomes
from prodrome.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from prodrome.streaming.inbox import read_inbox
from prodrome.streaming.store import StreamStore
from tests.comparison import assert_same_rows
from tests.studies import EDGE_CASE_IDS, EDGE_CASE_NUMBERS
from tests.worked_example import read_csv_output


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_scan_csv_trims_column_names_parses_quotes_and_reads_na_as_null(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(' eid ,"note",31.0.0\n007,"x, ""y""",NA\n 7,,""\n')
    df = scan_csv(spark, str(tmp_path))
    assert df.columns == ["eid", "note", "31.0.0"]
    assert collect_sorted_rows(df) == [(" 7", None, None), ("007", 'x, "y"', None)]


def test_scan_csv_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("eid,event_dt\n1,2001-01-01\n")
    (tmp_path / "b.csv").write_text("event_dt,eid\n2001-01-01,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path)).collect()


def test_scan_csv_splits_only_files_without_multiline_fields(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("eid,note\n" + '1,"a,b"\n' * 100)
    (tmp_path / "broken.csv").write_text("eid,note\n" + '1,"a\nb"\n' * 100)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 200):
        assert scan_csv(spark, str(tmp_path / "plain.csv")).rdd.getNumPartitions() > 1
        assert (
            collect_sorted_rows(scan_csv(spark, str(tmp_path / "broken.csv")))
            == [("1", "a\nb")] * 100
        )
    with setting(spark, csv_files.MULTI_LINE_CONF, False), pytest.raises(
        Exception, match="Malformed CSV record"
    ):
        scan_csv(spark, str(tmp_path / "broken.csv"), columns=["eid"]).collect()


def test_read_inbox_parses_csv_like_scan_csv(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('eid,note\n1,"a\nb"\n2,NaN\n3,N/A\n4,NA\n')
    store = StreamStore(spark, str(tmp_path / "store"))
    expected = [("1", "a\nb"), ("2", None), ("3", None), ("4", "NA")]
    with setting(spark, csv_files.NULL_TOKENS_CONF, "NaN,N/A"):
        assert collect_sorted_rows(scan_csv(spark, str(tmp_path / "in"))) == expected
        stream_df = read_inbox(
            spark, str(tmp_path / "in"), "eid string, note string", file_format="csv"
        )
    assert (
        collect_sorted_rows(store.append(stream_df, lambda batch_df: batch_df))
        == expected
    )

    (tmp_path / "in" / "b.csv").write_text("eid,note\n5\n")
    with pytest.raises(Exception, match="Malformed CSV record"):
        store.append(stream_df, lambda batch_df: batch_df)


def test_load_population_uses_custom_key_and_null_tokens(spark, tmp_path):
    input_path = tmp_path / "population.csv"
    options = {"population_key": "ID", "null_tokens": ["null", "N/A"]}
    csv_text = 'ID,note,31.0.0\n007,"two\nlines",1.5\n8,,N/A\nnull,x,2\nnull,y,\n'
    input_path.write_text(csv_text)
    population_df = load_population(
        spark, str(input_path), str(tmp_path / "out"), **options
    )
    assert population_df.dtypes == [
        ("population_id", "string"),
        ("note", "string"),
        ("31.0.0", "double"),
    ]

    for invalid_line, message in {
        "8,again,1\n": "more than once",
        "9,short\n": "Malformed CSV record",
    }.items():
        input_path.write_text(csv_text + invalid_line)
        with pytest.raises(Exception, match=message):
            load_population(spark, str(input_path), str(tmp_path / "out"), **options)
    assert collect_sorted_rows(population_df) == [
        ("007", "two\nlines", 1.5),
        ("8", None, None),
        (None, "x", 2),
        (None, "y", None),
    ]


def test_line_validation_honours_quotes_when_enabled(spark):
    raw_lines = [
        "eid,event_dt,note",
        '1,2,"a,""b"",c"',
        '1,2,5" nail',
        '1,2,"open,""',
        '1,"2,3"',
        '1,2,x"y,z"',
    ]
    rows = [("a", line_no, text) for line_no, text in enumerate(raw_lines, start=1)]
    delivery = Delivery.of_visits(
        spark.createDataFrame(rows, "file_name string, line_no long, line_text string")
    )
    rejected_df = delivery.rejected(honour_quotes=True).select(
        "line_no", "reason", "n_cells"
    )
    assert collect_sorted_rows(rejected_df) == [
        (4, "open_quote", 3),
        (5, "short", 2),
        (6, "long", 4),
    ]


def test_group_parts_by_header_raises_on_missing_header(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("eid,record_type\n1,x_row\n")
    (tmp_path / "part-1.csv").write_text("2,x_row\n")
    with pytest.raises(InputError, match="part-1.csv"):
        csv_files.group_parts_by_header(spark, str(tmp_path), "record_type")


def test_write_csv_round_trips_edge_case_values(spark, tmp_path):
    rows = [
        (eid, number)
        for eid in (*EDGE_CASE_IDS, "", None)
        for number in EDGE_CASE_NUMBERS
    ]
    df = spark.createDataFrame(rows, "eid string, `31.0.0` double")
    assert collect_sorted_rows(
        write_csv(df, str(tmp_path)).selectExpr("eid", "string(`31.0.0`)")
    ) == collect_sorted_rows(df.selectExpr("eid", "string(`31.0.0`)"))


def test_assign_disease_breaks_ties_by_line_order_across_file_splits(spark, tmp_path):
    def make_outcome_lines(class_offset: int) -> list[str]:
        one_hot_flags = [
            ",".join(str(int(index == class_id)) for index in range(7))
            for class_id in range(7)
        ]
        return [
            f"{eid},2001-01-01,{one_hot_flags[(eid + class_offset) % 7]}"
            for eid in range(200)
        ]

    header = ",".join(["eid", "event_dt", *FIBROSIS_STUDY.names])
    (tmp_path / "outcomes.csv").write_text(
        "\n".join(
            [
                header,
                *make_outcome_lines(0),
                *make_outcome_lines(1),
                *make_outcome_lines(2),
            ]
        )
    )

    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        assigned_df = assign_disease(
            read_outcomes(spark, str(tmp_path / "outcomes.csv"))
        )
    assert dict(assigned_df.select("eid", "class_id").collect()) == {
        str(eid): eid % 7 for eid in range(200)
    }


def test_read_lines_numbers_lines_per_file_across_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"a{n}" * (n % 5) for n in range(1, 700)],
        "b.csv": ["only line"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")

    with setting(spark, "spark.sql.files.maxPartitionBytes", 300):
        lines_df = read_lines(spark, str(tmp_path))

    expected = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(lines_df) == sorted(expected, key=str)


def test_read_lines_distinguishes_same_file_name_in_different_directories(
    spark, tmp_path
):
    for month in ("january", "february"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "visits.csv").write_text(f"eid\n{month}\n")
    line_counts_df = (
        read_lines(spark, str(tmp_path)).groupBy("file_name").max("line_no")
    )
    assert [n_lines for _, n_lines in line_counts_df.collect()] == [2, 2]


def test_unpack_lines_round_trips_across_multiple_volumes(spark, tmp_path):
    file_names = F.array(*map(F.lit, ["007", "é/ %.csv", ""]))
    lines_df = spark.range(1, 101).select(
        F.explode(file_names).alias("file_name"),
        F.col("id").alias("line_no"),
        F.hex(F.hash("id")).alias("line_text"),
    )
    unpack_lines(lines_df.orderBy("line_text"), str(tmp_path), lines_per_volume=30)
    assert_same_rows(read_lines(spark, str(tmp_path)), lines_df)


def test_with_cells_aligns_by_name_regardless_of_column_order(spark):
    column_names = [f"A{n}" for n in range(60)]
    columns_by_file = {
        "same": column_names,
        "with a gap": column_names[:20] + column_names[25:],
        "reversed": column_names[:0:-1],
    }
    rows = [
        (file_name, line_no, ",".join(cells))
        for file_name, file_columns in columns_by_file.items()
        for line_no, cells in enumerate(
            [[*file_columns, "eid", "event_dt"], [*file_columns, "NA", "NA"]], start=1
        )
    ]
    delivery = Delivery.of_visits(
        spark.createDataFrame(rows, "file_name string, line_no long, line_text string")
    )

    aligned_rows = (
        delivery.with_cells(delivery.accepted(), column_names)
        .select("file_name", "cells", "absent")
        .collect()
    )

    assert len(aligned_rows) == len(columns_by_file)
    for file_name, cells, missing_indices in aligned_rows:
        assert cells == [
            name if name in columns_by_file[file_name] else "" for name in column_names
        ]
        assert missing_indices == [
            index for index, cell in enumerate(cells) if not cell
        ]


def test_joined_text_is_written_as_standard_csv(spark, tmp_path):
    df = spark.createDataFrame(
        [('"7', ' 1,,say "x",#'), ("#8", ",,,")], "eid string, joined string"
    )
    escaped_df = df.withColumn("joined", to_standard_csv(F.col("joined")))
    write_joined_csv(escaped_df, ["A1", "31.0.0", 'the "note"', "`"], str(tmp_path))
    assert read_csv_output(tmp_path) == (
        'eid,A1,31.0.0,the "note",`',
        ['"7, 1,,say "x",#', "#8,,,,"],
    )


def test_preserialized_features_match_write_csv_output(spark, tmp_path):
    ids = [eid for eid in (*EDGE_CASE_IDS, "\0", "a\0", "\r") if "\n" not in eid]
    df = spark.createDataFrame(
        [(eid, None, n) for eid in ids for n in EDGE_CASE_NUMBERS],
        "eid string, A1 byte, v double",
    )

    write_csv(df, str(tmp_path / "columns"))
    write_joined_csv(
        df.select("eid", to_csv_text(["A1", "v"])),
        ["A1", "v"],
        str(tmp_path / "joined"),
    )

    def read_sorted_lines(dir_name: str) -> list[bytes]:
        part_files = (tmp_path / dir_name).glob("part-*")
        return sorted(
            line
            for part_file in part_files
            for line in part_file.read_bytes().split(b"\n")
            if line
        )

    assert read_sorted_lines("joined") == read_sorted_lines("columns")
    assert_same_rows(read_written_csv(spark, str(tmp_path / "joined"), df.schema), df)


def test_preserialized_features_match_write_csv_bytes_for_wide_schema(spark, tmp_path):
    indicator_exprs = [
        f"tinyint(nullif(pmod(hash(id, {n}), 3), 2)) AS A{n}" for n in range(1801)
    ]
    static_exprs = [f"(id - 9) / {n + 1} AS `{n}.0.0`" for n in range(204)]
    df = spark.range(20, numPartitions=1).selectExpr(
        """concat(' "#,', id) AS eid""", *indicator_exprs, *static_exprs
    )

    with setting(spark, "spark.sql.codegen.factoryMode", "NO_CODEGEN"):
        write_csv(df, str(tmp_path / "columns"))
        write_joined_csv(
            df.select("eid", to_csv_text(df.columns[1:])),
            df.columns[1:],
            str(tmp_path / "joined"),
        )

    [columns_file], [joined_file] = (
        (tmp_path / dir_name).glob("part-*") for dir_name in ("columns", "joined")
    )
    assert joined_file.read_bytes() == columns_file.read_bytes()


def test_load_visit_files_casts_columns_audits_invalid_values_and_reports_rejected_files(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "eid,event_dt,31.0.0,A010,B020\n1,2001-2-3,0.5,1.0,\n2,soon,tall,1.5,300\n"
    )
    (input_dir / "b.csv").write_text("C030,event_dt,eid\n1,2001-02-04,NA\n")
    (input_dir / "c.csv").write_text("eid,day\n4,2001-02-05\n")

    with caplog.at_level(logging.WARNING):
        load_visit_files(spark, str(input_dir), output_dir)
    load_visit_files(spark, str(input_dir), output_dir)

    visits_df = spark.read.parquet(output_dir)
    assert visits_df.dtypes[4:8] == [
        ("A010", "tinyint"),
        ("B020", "tinyint"),
        ("C030", "tinyint"),
        ("31.0.0", "double"),
    ]
    actual_df = visits_df.selectExpr(
        "eid", "string(event_dt)", "A010", "B020", "C030", "`31.0.0`", "load_audit.*"
    )
    assert collect_sorted_rows(actual_df) == [
        ("1", "2001-02-03", 1, None, None, 0.5, 1, []),
        ("2", None, None, None, None, None, 0, ["A010=1.5", "B020=300", "31.0.0=tall"]),
        (None, "2001-02-04", None, None, 1, None, 0, []),
    ]
    assert "Refused c.csv: missing columns [event_dt]" in caplog.text
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/{QUARANTINE_DIR}/visits/refused_files")
    ) == [("c.csv", "event_dt", "")]


class TestVersionedTable:
    SCHEMA = f"eid string, value int, {TOMBSTONE_COLUMN} boolean"

    @pytest.fixture
    def table(self, spark, tmp_path) -> VersionedTable:
        table = VersionedTable(spark, str(tmp_path), max_changes=3)
        table.overwrite(
            spark.createDataFrame(
                [("a", 1), ("a", 2), ("b", 3), ("c", 4)], "eid string, value int"
            )
        )
        return table

    def test_replace_upserts_and_deletes_all_rows_for_a_key(self, spark, table):
        rows = [("a", 5, False), ("b", None, True), ("d", 6, None), ("d", 6, None)]
        changes_df = spark.createDataFrame(rows, self.SCHEMA)
        for _ in range(2):
            table.replace(changes_df)
            assert collect_sorted_rows(table.read()) == [
                ("a", 5),
                ("c", 4),
                ("d", 6),
                ("d", 6),
            ]
        assert collect_sorted_rows(table.read(version=0)) == [
            ("a", 1),
            ("a", 2),
            ("b", 3),
            ("c", 4),
        ]

    def test_read_ignores_uncommitted_version(self, spark, table, tmp_path):
        spark.createDataFrame([("a", 9, False)], self.SCHEMA).write.parquet(
            str(tmp_path / "v000000001")
        )
        assert len(collect_sorted_rows(table.read())) == 4

        table.replace(spark.createDataFrame([("c", None, True)], self.SCHEMA))
        assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2), ("b", 3)]

    def test_compacts_into_snapshot_at_max_changes(self, spark, table):
        for change in [("a", None, True), ("b", 7, False), ("a", 8, False)]:
            table.replace(spark.createDataFrame([change], self.SCHEMA))
        assert collect_sorted_rows(table.read()) == [("a", 8), ("b", 7), ("c", 4)]
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1

    def test_writer_expires_only_its_own_old_versions(self, spark, table, tmp_path):
        second_writer = VersionedTable(spark, table.path, max_changes=2)
        for value in range(7):
            second_writer.replace(spark.sql(f"SELECT 'a' AS eid, {value} AS value"))
            assert len(list(tmp_path.iterdir())) <= 1 + 2 * (
                1 + second_writer.max_changes
            )
        assert collect_sorted_rows(table.read()) == [("a", 6), ("b", 3), ("c", 4)]
        assert len(collect_sorted_rows(table.read(version=0))) == 4
        with pytest.raises(FileNotFoundError):
            table.read(version=2)
