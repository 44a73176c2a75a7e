"""Backfill the streaming jobs from a directory of study tables, replaying each input in several deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodrome.layout import KEYS, first_column_per_field
from prodrome.operators.datasets import CASE_CONTROL_COLUMNS, to_multiclass_short_form
from prodrome.operators.enrichment import select_static_features
from prodrome.operators.shaping import short_form
from prodrome.sources.tables import StudyTables
from prodrome.storage import create_scratch_folder
from prodrome.streaming import jobs
from prodrome.streaming.inbox import replay_as_stream
from prodrome.streaming.store import StreamStore


def stream_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each patient's first visit date from the visit stream."""
    tables = StudyTables(spark, data_dir)
    return jobs.track_first_visits(
        replay_as_stream(tables.visits.select(*KEYS)), _create_store(spark), tables.spec
    )


def stream_assign_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute disease assignments from an out-of-order outcome stream."""
    tables = StudyTables(spark, data_dir)
    return jobs.track_assignments(
        replay_as_stream(tables.outcomes), _create_store(spark), tables.spec
    )


def stream_eligible_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the eligible cohort from independent outcome and visit streams."""
    tables = StudyTables(spark, data_dir)
    streams = replay_as_stream(tables.outcomes), replay_as_stream(
        tables.visits.select(*KEYS)
    )
    return jobs.track_cohort(*streams, _create_store(spark), tables.spec)


def stream_xy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed visits to the multiclass dataset and return it in short form."""
    tables = StudyTables(spark, data_dir)
    stream_df = replay_as_stream(tables.visits)
    result_df = jobs.append_multiclass_rows(
        stream_df, tables.outcomes, tables.visits, _create_store(spark), tables.spec
    )
    return to_multiclass_short_form(result_df, tables.spec)


def stream_case_control_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new visits into the case/control datasets and return the appended rows in short form."""
    tables = StudyTables(spark, data_dir)
    stream_df = replay_as_stream(tables.new_visits)
    result_df = jobs.append_case_control_rows(
        stream_df, tables.outcomes, tables.visits, _create_store(spark), tables.spec
    )
    return short_form(result_df, *CASE_CONTROL_COLUMNS, with_static=False)


def stream_enrich_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of new visits, enrich it with one static column per field and return it in short form."""
    tables = StudyTables(spark, data_dir)
    static_df = select_static_features(
        tables.population, features=first_column_per_field(tables.population.columns)
    )
    result_df = jobs.append_enriched_visits(
        replay_as_stream(tables.new_visits),
        static_df,
        _create_store(spark),
        tables.spec,
    )
    return short_form(result_df, *KEYS)


def stream_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per delivery of new visits, the rows scanned and retained and those that make the cohort stale."""
    tables = StudyTables(spark, data_dir)
    stream_df = replay_as_stream(tables.new_visits.select("batch_no", *KEYS))
    return jobs.track_deliveries(
        stream_df, tables.outcomes, tables.visits, _create_store(spark), tables.spec
    )


def _create_store(spark: SparkSession) -> StreamStore:
    return StreamStore(spark, create_scratch_folder(spark, "stream"))
