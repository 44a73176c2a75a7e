"""Incrementally update a stored cohort and multiclass dataset with late-arriving records.

A late visit can make a patient eligible, and a late outcome can relabel or remove one. The store persists
each patient's index outcome and first visit date, so only the patients in a delivery are re-evaluated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome import storage
from prodrome.errors import InputError
from prodrome.layout import KEYS
from prodrome.operators import cohort
from prodrome.operators.cleaning import with_delivery_rank
from prodrome.operators.datasets import multiclass_rows, is_on_or_before_diagnosis
from prodrome.operators.enrichment import (
    POPULATION_KEY,
    append_visits,
    align_to_visit_schema,
)
from prodrome.operators.joins import Lookup
from prodrome.operators.shaping import repartition_for_parallelism
from prodrome.session import map_concurrently
from prodrome.sources.tables import read_outcomes, read_table, read_visits
from prodrome.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import join_path, materialize, require_disjoint_paths


@dataclass(frozen=True)
class CohortChange:
    """The changes from one delivery: new or updated patient facts, and cohort rows to upsert or delete."""

    facts: DataFrame
    cohort: DataFrame


def compute_delivery_id(outcomes: DataFrame, visits: DataFrame) -> str:
    """Compute a content-based id, so that a duplicate delivery is detected regardless of its path."""
    return "-".join(
        map_concurrently(visits.sparkSession, storage.digest, [outcomes, visits])
    )


class DeliveryLog:
    """Log of a store's incremental deliveries, with one ``<number>-<id>`` folder each, in arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def begin(self, delivery_id: str, visits: DataFrame | None) -> int:
        """Register a delivery and persist any given visits, unless already logged. Return its 1-based sequence number."""
        if not re.fullmatch(r"[\w.-]+", delivery_id):
            raise InputError(
                "a delivery id may have only letters, digits, dots, hyphens and underscores"
            )
        received_ids = self._ids("_RECEIVED")
        if delivery_id in received_ids:
            return received_ids.index(delivery_id) + 1
        if received_ids != self._ids("_APPLIED"):
            raise InputError(
                f"delivery {received_ids[-1]} was stopped half-way; apply it again before any other"
            )
        folder = self._folder(len(received_ids) + 1, delivery_id)
        if visits is not None:
            storage.write_table(visits, folder)
        storage.write_file(self._spark, join_path(folder, "_RECEIVED"))
        return len(received_ids) + 1

    def finish(self, sequence_no: int, delivery_id: str) -> None:
        storage.write_file(
            self._spark, join_path(self._folder(sequence_no, delivery_id), "_APPLIED")
        )

    def visits(self) -> list[DataFrame]:
        """Return the persisted visits of each delivery."""
        return [
            self._spark.read.parquet(self._folder(*entry))
            for entry in enumerate(self._ids("_RECEIVED"), 1)
        ]

    def _folder(self, sequence_no: int, delivery_id: str) -> str:
        return join_path(self._path, f"{sequence_no:09d}-{delivery_id}")

    def _ids(self, marker: str) -> list[str]:
        marker_paths = storage.glob(self._spark, join_path(self._path, "*", marker))
        return [path.split("/")[-2].partition("-")[2] for path in marker_paths]


class CohortStore:
    """Versioned storage for the eligible cohort, its underlying patient facts and, optionally, its multiclass dataset.

    Facts are always committed last, which makes retries idempotent: an interrupted delivery is still
    treated as new and is reprocessed, while a completed one changes no facts and is a no-op.
    A store with a dataset also persists the visits of each incremental delivery exactly once.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: StudySpec = FIBROSIS_STUDY
    ):
        self.spark = spark
        self.spec = spec
        self.facts = VersionedTable(spark, join_path(path, "facts"))
        self.cohort = VersionedTable(spark, join_path(path, "cohort"))
        self.dataset = VersionedTable(spark, join_path(path, "dataset"))
        self.deliveries = DeliveryLog(spark, join_path(path, "deliveries"))
        self._origin = join_path(path, "origin.json")

    def exists(self) -> bool:
        return self.facts.version is not None

    def create(
        self, outcomes: DataFrame, visits: DataFrame, with_dataset: bool = False
    ) -> None:
        """Build the store from the initial delivery."""
        with storage.short_lived_scratch(self.spark):
            ranked_outcomes = with_delivery_rank(outcomes, 0, self.spec)
            facts = materialize(
                cohort.build_patient_facts(ranked_outcomes, visits, self.spec), "facts"
            )
            self.cohort.overwrite(cohort.build_cohort_from_facts(facts, self.spec))
            if with_dataset:
                cohort_lookup = Lookup.of_stored(self.cohort.read())
                self.dataset.overwrite(
                    repartition_for_parallelism(
                        multiclass_rows(visits, cohort_lookup, self.spec), visits
                    )
                )
                storage.write_json(
                    self.spark, self._origin, {"n_visits": visits.count()}
                )
            self.facts.overwrite(facts)

    def apply(
        self,
        outcomes: DataFrame,
        visits: DataFrame,
        initial_visits: DataFrame | None = None,
        rank: int | None = None,
        delivery_id: str | None = None,
    ) -> None:
        """Merge an incremental delivery as inserts, updates and deletes. Replaying an id does not duplicate visits.

        Date ties go to the outcome with the lower ``rank``, which defaults to arrival order.
        A store with a dataset also requires ``initial_visits``, the visits it was created from,
        to backfill the history of patients who join the cohort.
        """
        has_dataset = self.dataset.version is not None
        if has_dataset and not self._is_origin(initial_visits):
            raise InputError(
                "a stored dataset is refreshed with the visits that it was created from, and no others"
            )
        delivery_id = delivery_id or compute_delivery_id(
            outcomes, visits if has_dataset else visits.select(*KEYS)
        )
        sequence_no = self.deliveries.begin(
            delivery_id, visits if has_dataset else None
        )
        with storage.short_lived_scratch(self.spark):
            change = self._change(
                with_delivery_rank(
                    outcomes, sequence_no if rank is None else rank, self.spec
                ),
                visits,
            )
            if has_dataset:
                self._refresh_dataset(
                    change,
                    reduce(append_visits, self.deliveries.visits(), initial_visits),
                    visits,
                )
            self.cohort.replace(change.cohort)
            self.facts.replace(change.facts)
        self.deliveries.finish(sequence_no, delivery_id)

    def _is_origin(self, visits: DataFrame | None) -> bool:
        return (
            visits is not None
            and visits.count()
            == storage.read_json(self.spark, self._origin)["n_visits"]
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the net change for every patient in either the current cohort or the given version."""
        tracked_fields = F.struct(*cohort.COHORT_COLUMNS[1:])
        old_cohort = self.cohort.read(version).select(
            "eid", tracked_fields.alias("old")
        )
        new_cohort = self.cohort.read().select("eid", tracked_fields.alias("new"))
        change_type = (
            F.when(F.col("old").isNull(), "inserted")
            .when(F.col("new").isNull(), "deleted")
            .when(F.col("old") != F.col("new"), "updated")
            .otherwise("unchanged")
        )
        return old_cohort.join(new_cohort, "eid", "full").select(
            "eid",
            change_type.alias("change_type"),
            "new.*",
            F.col("old.disease").alias("old_disease"),
        )

    def _change(self, outcomes: DataFrame, visits: DataFrame) -> CohortChange:
        incoming_facts = materialize(
            cohort.build_patient_facts(outcomes, visits, self.spec), "delivered-facts"
        )
        stored_facts = self.facts.read().toDF(
            "eid", "known_index_row", "known_first_visit"
        )
        matched_facts = Lookup.of_stored(incoming_facts.select("eid")).attach(
            stored_facts, "left_semi"
        )
        merged_facts = incoming_facts.join(matched_facts, "eid", "left").withColumns(
            {
                "index_row": F.least("index_row", "known_index_row"),
                "first_raw_event_dt": F.least(
                    "first_raw_event_dt", "known_first_visit"
                ),
            }
        )
        is_unchanged = F.expr(
            "index_row <=> known_index_row AND first_raw_event_dt <=> known_first_visit"
        )
        changed_facts = materialize(merged_facts.filter(~is_unchanged), "moved-facts")
        new_facts = changed_facts.select(*incoming_facts.columns)
        old_facts = changed_facts.select(*matched_facts.columns).toDF(
            *incoming_facts.columns
        )
        old_members = cohort.build_cohort_from_facts(old_facts, self.spec)
        return CohortChange(
            new_facts,
            _build_changeset(
                cohort.build_cohort_from_facts(new_facts, self.spec), old_members
            ),
        )

    def _refresh_dataset(
        self, change: CohortChange, all_visits: DataFrame, visits: DataFrame
    ) -> None:
        """Rebuild rows for patients whose label or dates changed, or who have a new visit on or before diagnosis."""
        earliest_new_visits = cohort.get_first_visits(visits, self.spec).selectExpr(
            "eid", "first_raw_event_dt AS event_dt"
        )
        unchanged_members = self.cohort.read().join(change.cohort, "eid", "left_anti")
        members_with_new_visits = (
            unchanged_members.join(earliest_new_visits, "eid")
            .filter(is_on_or_before_diagnosis())
            .drop("event_dt")
        )
        affected_lookup = Lookup.build(
            change.cohort.filter(F.col(TOMBSTONE_COLUMN).isNull())
            .drop(TOMBSTONE_COLUMN)
            .unionByName(members_with_new_visits)
        )
        rebuilt_df = multiclass_rows(all_visits, affected_lookup, self.spec)
        self.dataset.replace(
            _build_changeset(
                repartition_for_parallelism(rebuilt_df, all_visits),
                change.cohort.filter(TOMBSTONE_COLUMN),
            )
        )


def _build_changeset(upserts: DataFrame, patients: DataFrame) -> DataFrame:
    """Build a changeset that applies ``upserts`` and deletes any of ``patients`` with no upserted rows."""
    return upserts.unionByName(
        patients.select("eid", F.lit(True).alias(TOMBSTONE_COLUMN)),
        allowMissingColumns=True,
    )


def upsert_cohort(
    spark: SparkSession,
    outcomes: str,
    visits: str,
    new_outcomes: str,
    new_visits: str,
    store: str,
    rank: int | None = None,
    spec: StudySpec = FIBROSIS_STUDY,
    delivery_id: str | None = None,
) -> DataFrame:
    """Merge new outcomes and visits into a stored cohort, and return this run's changes per patient.

    The store is built from ``outcomes`` and ``visits`` if it does not exist yet.
    """
    require_disjoint_paths(spark, store, outcomes, visits, new_outcomes, new_visits)
    delivery = read_outcomes(spark, new_outcomes, spec), read_visits(spark, new_visits)
    cohort_store = CohortStore(spark, store, spec)
    if not cohort_store.exists():
        cohort_store.create(
            read_outcomes(spark, outcomes, spec), read_visits(spark, visits)
        )
    previous_version = cohort_store.cohort.version
    cohort_store.apply(*delivery, rank=rank, delivery_id=delivery_id)
    return cohort_store.changes_since(previous_version)


def refresh_multiclass(
    spark: SparkSession,
    outcomes: str,
    visits: str,
    new_outcomes: str,
    new_visits: str,
    population: str,
    store: str,
    population_key: str = POPULATION_KEY,
    rank: int | None = None,
    spec: StudySpec = FIBROSIS_STUDY,
    delivery_id: str | None = None,
) -> DataFrame:
    """Incrementally refresh a stored multiclass dataset by replacing the affected patients' rows, and return it.

    The store is built from ``outcomes`` and ``visits`` if it does not exist yet. Pass the same two
    inputs on every later run, as the store persists incremental deliveries itself. New visits are
    enriched with static features from the population table.
    """
    require_disjoint_paths(
        spark, store, outcomes, visits, new_outcomes, new_visits, population
    )
    initial_visits = read_visits(spark, visits)
    incoming_outcomes = read_outcomes(spark, new_outcomes, spec)
    incoming_visits = read_visits(spark, new_visits)
    aligned_visits = align_to_visit_schema(
        initial_visits, incoming_visits, read_table(spark, population), population_key
    )
    cohort_store = CohortStore(spark, store, spec)
    if not cohort_store.exists():
        cohort_store.create(
            read_outcomes(spark, outcomes, spec), initial_visits, with_dataset=True
        )
    elif cohort_store.dataset.version is None:
        raise InputError(
            f"{store} holds a cohort without a dataset; choose a new folder"
        )
    cohort_store.apply(
        incoming_outcomes,
        aligned_visits,
        initial_visits,
        rank,
        delivery_id or compute_delivery_id(incoming_outcomes, incoming_visits),
    )
    return cohort_store.dataset.read()
