"""Test query plan properties that affect scalability on a cluster: scans, shuffles, broadcasts and data skew."""

from __future__ import annotations

import re
import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from prodrome import storage
from prodrome.catalog import QUERIES
from prodrome.models.graphsage import GraphSage
from prodrome.models.han import Han
from prodrome.models.sequence import MinimalGru
from prodrome.models.shards import Shards
from prodrome.operators.joins import BROADCAST_LIMIT_CONF, ROWS_PER_SLICE_CONF, Lookup
from prodrome.operators.ordering import with_row_number
from prodrome.operators.shaping import repartition_for_parallelism
from prodrome.plans.case_control import write_case_control
from prodrome.plans.multiclass import write_multiclass
from prodrome.session import setting
from prodrome.sources import csv_files
from prodrome.sources.tables import StudyTables
from tests.comparison import assert_same_rows

N_ROWS = 24_000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed_visits(spark) -> DataFrame:
    """Return visits where a third of the rows share one hot key and another third have a null ID."""
    eid = F.expr("CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN string(id % 1000) END")
    return spark.range(N_ROWS, numPartitions=24).select(eid.alias("eid"))


@pytest.fixture
def patients(spark) -> Lookup:
    return Lookup.build(
        spark.range(500).selectExpr("string(id) AS eid", "id * 2 AS label")
    )


def test_first_visits_read_two_columns_and_shuffle_once(spark, small_study, plan_of):
    plan = plan_of(QUERIES["first_visit"](spark, small_study))
    assert "ReadSchema: struct<eid:string,event_dt:string>" in plan
    assert plan.count("Exchange") == 1 and "partial_min" in plan


@pytest.mark.parametrize("name", ["multiclass_layout", "binary_layout"])
def test_wide_rows_are_scanned_once_and_never_shuffled_or_sent_to_python(
    spark, small_study, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_study))
    assert plan.count("visits.parquet") == 1
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("write", [write_multiclass, write_case_control])
def test_non_broadcast_cohort_join_scans_visits_twice_and_shuffles_packed_rows(
    spark, small_study, without_broadcasts, plan_of, monkeypatch, tmp_path, write
):
    tables = StudyTables(spark, small_study)
    n_scanned = spark.sparkContext.accumulator(0)
    plans = []

    def count_scanned_rows(batches):
        for batch in batches:
            n_scanned.add(batch.num_rows)
            yield batch

    def capture_plan(df: DataFrame, path: str):
        plans.append(plan_of(df, "formatted"))
        return storage.replacing(df, path)

    monkeypatch.setattr(csv_files, "replacing", capture_plan)
    write(
        tables.outcomes,
        tables.visits.mapInArrow(count_scanned_rows, tables.visits.schema),
        str(tmp_path),
        tables.spec,
    )

    assert n_scanned.value == 2 * tables.visits.count()
    shuffle_inputs = [
        re.sub(r"#\w+", "", line).split(", ")
        for line in re.findall(r"\) Exchange\nInput .*: \[(.*)]", plans[0])
    ]
    assert (
        any("joined" in columns for columns in shuffle_inputs)
        and max(map(len, shuffle_inputs)) < 20
    )


def test_stream_uses_concurrent_writer_per_disease_to_avoid_sorting(
    spark, awkward_study, monkeypatch
):
    write_parquet = DataFrameWriter.parquet
    writer_limits = []

    def capture_writer_limit(writer: DataFrameWriter, path: str) -> None:
        if "micro_batch=" in path:
            writer_limits.append(
                int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_writer_limit)
    QUERIES["stream_case_control_rows"](spark, awkward_study)

    # Spark falls back to sorting as soon as the limit is reached.
    assert min(writer_limits) > len(StudyTables(spark, awkward_study).spec.diseases)


@pytest.mark.parametrize(
    "name", ["code_transitions", "code_list_comparison", "code_cooccurrence_edges"]
)
def test_filters_do_not_repeat_code_unpacking(spark, awkward_study, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward_study), "formatted")
    assert "bit_count" in plan and not re.search("(?i)condition ?: .*bit_count", plan)


def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed_visits, patients, plan_of
):
    with setting(spark, BROADCAST_LIMIT_CONF, patients.n_bytes + 1):
        assert "BroadcastHashJoin" in plan_of(patients.attach(skewed_visits))
    with setting(spark, BROADCAST_LIMIT_CONF, patients.n_bytes - 1):
        assert "Broadcast" not in plan_of(patients.attach(skewed_visits, "left"))
        inner_plan = plan_of(patients.attach(skewed_visits))
    assert "ShuffledHashJoin [eid" in inner_plan
    assert inner_plan.count("BroadcastExchange") == 1 and re.search(
        r"BroadcastHashJoin .*\[_word_no.*LeftSemi", inner_plan
    )


def test_large_lookup_is_filtered_to_delivery_keys_and_broadcast(
    spark, skewed_visits, patients, plan_of
):
    delivery_df = skewed_visits.filter("eid IS NULL OR eid IN ('7', '8', '999')")
    with setting(spark, BROADCAST_LIMIT_CONF, patients.n_bytes // 10):
        joined_df = patients.attach(delivery_df, "left")
    assert re.findall(r"\w*Exchange", plan_of(joined_df)) == ["BroadcastExchange"]
    assert_same_rows(joined_df, delivery_df.join(patients.table, "eid", "left"))


def test_unmatched_rows_are_prefiltered_before_shuffle(spark, patients):
    visits_df = spark.range(N_ROWS, numPartitions=4).selectExpr(
        "string(id % 10000) AS eid"
    )
    expected_df = visits_df.join(patients.table, "eid")
    with setting(spark, BROADCAST_LIMIT_CONF, patients.n_bytes // 10):
        assert_same_rows(patients.attach(visits_df), expected_df)
        assert (
            patients.likely_matches(visits_df).count()
            < expected_df.count() + N_ROWS / 10
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_hot_keys_preserves_join_results(
    skewed_visits, patients, without_broadcasts, how
):
    assert_same_rows(
        patients.attach(skewed_visits, how),
        skewed_visits.join(patients.table, "eid", how),
    )


def test_shuffle_join_splits_hot_keys_across_partitions(
    spark, skewed_visits, patients, without_broadcasts
):
    with (
        setting(spark, ROWS_PER_SLICE_CONF, 400),
        setting(spark, "spark.sql.shuffle.partitions", 32),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        partition_counts_df = (
            patients.attach(skewed_visits, "left")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < N_ROWS / 8


def test_row_numbers_are_contiguous_with_duplicate_rows(spark, skewed_visits):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        numbered_df = with_row_number(skewed_visits.fillna(""), ["eid"])
    sorted_table = numbered_df.toArrow().sort_by("row_no")
    assert sorted_table["row_no"].to_pylist() == list(range(1, N_ROWS + 1))
    assert sorted_table["eid"].to_pylist() == sorted(sorted_table["eid"].to_pylist())
    ranges_df = spark.read.parquet(
        *(file for file in numbered_df.inputFiles() if "/sorted-" in file)
    )
    assert (
        ranges_df.groupBy("_range").count().agg(F.max("count")).first()[0] < N_ROWS / 4
    )


def test_repartitions_only_below_default_parallelism(spark):
    n_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=n_cores)
    assert repartition_for_parallelism(partitioned_df) is partitioned_df
    assert (
        repartition_for_parallelism(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == n_cores
    )


def test_tree_aggregation_sums_across_many_shards(spark):
    examples_df = spark.range(400).selectExpr(
        "string(id) AS eid", "array(1) AS labels", "id"
    )

    def compute_count_and_sum(batches, factor):
        return sum(
            (
                np.array([len(batch), factor * batch["id"].to_numpy().sum()])
                for batch in batches
            ),
            np.zeros(2),
        )

    with Shards(examples_df, n_examples=40_000_000) as shards:
        assert shards.n_shards >= 40
        assert shards.sum(compute_count_and_sum, 2, (2,)).tolist() == [
            400,
            2 * sum(range(400)),
        ]


def test_networks_unpickle_on_executors_without_prodrome_installed(tmp_path):
    pickled_networks = cloudpickle.dumps(
        [GraphSage(2, 3, 4), Han(2, 3, 4), MinimalGru(3, 4)]
    )
    load_script = "import pickle, sys; sys.modules['prodrome'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_networks,
        cwd=tmp_path,
        check=True,
    )


def test_scratch_tables_are_written_to_shared_directory(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert all(
        storage.shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_short_lived_scratch_removes_only_directories_created_in_scope(spark):
    existing_dir = storage.create_scratch_folder(spark, "earlier")
    with storage.short_lived_scratch(spark):
        scoped_dir = storage.create_scratch_folder(spark, "inner")
        assert storage.exists(spark, scoped_dir)
    assert storage.exists(spark, existing_dir) and not storage.exists(spark, scoped_dir)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
