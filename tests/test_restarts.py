"""Test that jobs restarted after a failure at any point produce the same result as an uninterrupted run."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from prodrome import InputError, storage
from prodrome.catalog import QUERIES
from prodrome.definitions import get_sql_definition
from prodrome.layout import KEYS
from prodrome.operators.datasets import CASE_CONTROL_COLUMNS, to_multiclass_short_form
from prodrome.operators.enrichment import select_static_features
from prodrome.operators.shaping import short_form
from prodrome.plans import study
from prodrome.plans.incremental import CohortStore, DeliveryLog, refresh_multiclass
from prodrome.plans.multiclass import build_multiclass
from prodrome.sources import versioned
from prodrome.sources.tables import StudyTables
from prodrome.streaming import jobs
from prodrome.streaming.inbox import read_inbox, replay_as_stream
from prodrome.streaming.store import StreamStore
from tests.comparison import assert_same_rows, run_sql
from tests.studies import STATIC_COLUMNS, write_edge_case_study
from tests.worked_example import OUTCOMES, VISITS, write_inputs


@pytest.fixture
def tables(spark, awkward_study) -> StudyTables:
    return StudyTables(spark, awkward_study)


def run_reference_sql(tables: StudyTables, name: str):
    return run_sql(tables.folder, get_sql_definition(QUERIES[name]))


@contextmanager
def stopped_at(module, function: str, call_no: int = 1) -> Iterator[None]:
    """Inject a failure on the given call to a function and assert that the enclosed block raises it."""
    original = getattr(module, function)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call_no:
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(module, function, fail_on_nth_call)
        yield


class Inbox:
    """A streaming source directory that receives a table in two halves, with the later dates first."""

    def __init__(self, tables: StudyTables, name: str, parent_dir: Path):
        self.folder = parent_dir / name
        self.folder.mkdir()
        rows = pq.read_table(tables.path(name)).sort_by([("event_dt", "descending")])
        self.waiting = [rows.slice(len(rows) // 2), rows.slice(0, len(rows) // 2)]
        self.stream = read_inbox(
            tables.spark, str(self.folder), tables.table(name).schema, files_per_batch=1
        )

    def deliver(self) -> None:
        pq.write_table(
            self.waiting.pop(), self.folder / f"delivery-{len(self.waiting)}.parquet"
        )


def remove_last_commit(store: StreamStore) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commits_dir = Path(store.path, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


STREAMS = {
    "stream_first_visit": (
        "visits",
        lambda df, _, store: jobs.track_first_visits(df, store),
    ),
    "stream_assign_disease": (
        "outcomes",
        lambda df, _, store: jobs.track_assignments(df, store),
    ),
    "stream_xy_rows": (
        "visits",
        lambda df, static_inputs, store: to_multiclass_short_form(
            jobs.append_multiclass_rows(df, *static_inputs, store)
        ),
    ),
    "stream_case_control_rows": (
        "new_visits",
        lambda df, static_inputs, store: short_form(
            jobs.append_case_control_rows(df, *static_inputs, store),
            *CASE_CONTROL_COLUMNS,
            with_static=False,
        ),
    ),
    "stream_delivery_report": (
        "new_visits",
        lambda df, static_inputs, store: jobs.track_deliveries(
            df, *static_inputs, store
        ),
    ),
}


def test_replay_as_stream_emits_all_rows_across_micro_batches(spark, tables, tmp_path):
    store = StreamStore(spark, str(tmp_path))
    assert_same_rows(
        store.append(
            replay_as_stream(tables.outcomes, n_deliveries=4), lambda batch: batch
        ),
        tables.outcomes,
    )
    assert len(list(Path(store.result_path).iterdir())) == 4


def test_enrichment_stream_starts_empty_and_replays_without_duplicates(
    spark, tables, tmp_path
):
    inbox = Inbox(tables, "new_visits", tmp_path)
    store = StreamStore(spark, str(tmp_path / "store"))
    static_features = select_static_features(tables.population, features=STATIC_COLUMNS)
    assert jobs.append_enriched_visits(inbox.stream, static_features, store).isEmpty()

    while inbox.waiting:
        inbox.deliver()
        enriched_df = jobs.append_enriched_visits(inbox.stream, static_features, store)
        remove_last_commit(store)

    assert_same_rows(
        short_form(enriched_df, *KEYS),
        run_reference_sql(tables, "stream_enrich_visits"),
    )


def test_incremental_cohort_upserts_are_idempotent(spark, tables, tmp_path):
    store = CohortStore(spark, str(tmp_path))
    store.create(tables.outcomes, tables.visits)

    for batch_numbers in ([3, 4], [1, 2], [3, 4]):
        batch_filter = F.col("batch_no").isin(batch_numbers)
        store.apply(
            tables.new_outcomes.filter(batch_filter),
            tables.new_visits.filter(batch_filter),
            rank=1,
        )

    assert_same_rows(store.changes_since(0), run_reference_sql(tables, "cohort_upsert"))
    assert {
        row["change_type"]
        for row in store.changes_since(store.cohort.version - 1).collect()
    } == {"unchanged"}


def test_refresh_interrupted_between_commits_recovers_without_stale_or_duplicate_rows(
    spark, tables, tmp_path
):
    paths = [
        *map(
            tables.path,
            ["outcomes", "visits", "new_outcomes", "new_visits", "population"],
        ),
        str(tmp_path),
    ]
    expected = run_reference_sql(tables, "multiclass_dataset_refresh")

    # Creating the store takes three commits and a refresh three more: dataset, cohort and facts.
    for commit_no in (5, 3):
        with stopped_at(versioned, "write_file", commit_no):
            refresh_multiclass(spark, *paths)

    for _ in range(2):
        assert_same_rows(
            to_multiclass_short_form(refresh_multiclass(spark, *paths)), expected
        )


def test_incremental_refresh_with_replayed_delivery_matches_full_rebuild(
    spark, tmp_path
):
    header = OUTCOMES.splitlines()[0]
    # Every delivery updates p01, and the last two tie on p11's diagnosis date.
    deliveries = [
        ("", "p01,2007-01-01,1,0,0,0,0\np02,2001-01-01,0,0,0,1,0\n"),
        ("p11,2030-01-01,1,0,0,0,0,0,0\n", "p01,2006-01-01,0,0,0,0,1\n"),
        (
            "p11,2030-01-01,0,0,1,0,0,0,0\np01,2008-06-01,0,1,0,0,0,0,0\n",
            "p01,2007-01-01,1,0,0,0,0\n",
        ),
    ]
    base_paths = write_inputs(tmp_path)
    population_path = tmp_path / "population.csv"
    store_path = str(tmp_path / "store")
    population_path.write_text("population_id,31.0.0\np01,5\np02,5\n")
    for delivery_no, (outcomes, visits) in enumerate([*deliveries, deliveries[0]]):
        (delivery_dir := tmp_path / f"turn {delivery_no}").mkdir()
        delivery_paths = write_inputs(
            delivery_dir,
            f"{header}\n{outcomes}",
            f"{VISITS.splitlines()[0].rpartition(',')[0]}\n{visits}",
        )
        refreshed_df = refresh_multiclass(
            spark, *base_paths, *delivery_paths, str(population_path), store_path
        )

    outcomes, visits = map("".join, zip(*deliveries))
    (tmp_path / "all").mkdir()
    combined_paths = write_inputs(
        tmp_path / "all", OUTCOMES + outcomes, VISITS + visits.replace("\n", ",5\n")
    )
    assert_same_rows(
        refreshed_df,
        build_multiclass(spark, *combined_paths, str(tmp_path / "fresh")).dataset,
    )
    with pytest.raises(InputError, match="created from"):
        refresh_multiclass(
            spark, *combined_paths, *delivery_paths, str(population_path), store_path
        )


def test_incomplete_delivery_blocks_next_delivery(spark, tmp_path):
    log = DeliveryLog(spark, str(tmp_path))
    assert log.begin("march", None) == log.begin("march", None) == 1
    with pytest.raises(InputError, match="march"):
        log.begin("april", None)
    log.finish(1, "march")
    assert log.begin("april", None) == 2


def test_same_size_file_edit_changes_directory_fingerprint(spark, tmp_path):
    (part := tmp_path / "part-0.csv").write_text("p01,1,0")
    fingerprint_before = storage.fingerprint(spark, str(tmp_path))
    assert storage.fingerprint(spark, str(tmp_path)) == fingerprint_before
    part.write_text("p01,0,1")
    assert storage.fingerprint(spark, str(tmp_path)) != fingerprint_before


def test_study_rebuild_skips_completed_stages_unless_inputs_change(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    tables = StudyTables(spark, write_edge_case_study(input_dir, seed=1))
    paths = [
        *map(
            tables.path,
            ["outcomes", "new_outcomes", "visits", "new_visits", "population"],
        ),
        str(output_dir),
    ]

    def list_completed_files() -> set[Path]:
        return {*output_dir.glob("ehr/part-*"), *output_dir.glob("multiclass/part-*")}

    with stopped_at(study, "write_case_control"):
        study.rebuild_study(spark, *paths)
    files_before = list_completed_files()
    assert_same_rows(
        study.rebuild_study(spark, *paths), run_reference_sql(tables, "study_rebuild")
    )
    assert files_before and list_completed_files() == files_before

    write_edge_case_study(input_dir, seed=2)
    assert_same_rows(
        study.rebuild_study(spark, *paths), run_reference_sql(tables, "study_rebuild")
    )
