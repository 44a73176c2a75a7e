"""Enrich visits with static features from a population table. Values are not recoded or imputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.errors import InputError
from prodrome.functions.parsing import normalize_patient_id
from prodrome.functions.wide import finite_sql, quoted, select_by_name, text_literal
from prodrome.layout import (
    PROVENANCE,
    VisitLayout,
    require_columns,
    require_unique_columns,
)
from prodrome.operators.joins import Lookup

POPULATION_KEY = "population_id"


def select_static_features(
    population: DataFrame,
    key: str = POPULATION_KEY,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Select the population key as ``eid`` and the given features, which default to all non-key columns."""
    if features is None:
        features = [name for name in population.columns if name != key]
    require_columns(population.columns, [key, *features], "the population")
    return population.selectExpr(
        f"string({quoted(key)}) AS eid", *map(quoted, features)
    )


def require_unique_patients(static_df: DataFrame) -> None:
    """Raise `InputError` if `select_static_features` output has duplicate keys, which would fan out the join."""
    is_duplicate = F.col("eid").isNotNull() & (F.col("count") > 1)
    n_duplicate_keys = (
        static_df.groupBy("eid").count().agg(F.count_if(is_duplicate)).first()[0]
    )
    if n_duplicate_keys:
        raise InputError(
            f"the population has {n_duplicate_keys} keys that occur more than once"
        )


def build_static_lookup(static_df: DataFrame) -> Lookup:
    """Check that `select_static_features` output has unique keys and wrap it in a `Lookup`."""
    require_unique_patients(static_df)
    return Lookup.of_stored(static_df)


def enrich(visits: DataFrame, lookup: Lookup) -> DataFrame:
    """Left join static features to all visits, including invalid ones. Unmatched patients get nulls."""
    columns = [
        *visits.columns,
        *(name for name in lookup.table.columns if name != "eid"),
    ]
    require_unique_columns(columns, "the merged visit table")
    return select_by_name(
        lookup.attach(
            visits.withColumn("eid", normalize_patient_id(F.col("eid"))), "left"
        ),
        columns,
    )


def align_to_visit_schema(
    visits: DataFrame,
    new_visits: DataFrame,
    population: DataFrame,
    key: str = POPULATION_KEY,
) -> DataFrame:
    """Enrich the indicator-only ``new_visits`` with the static columns present in ``visits``."""
    static_df = select_static_features(
        population, key, VisitLayout(visits.columns).static
    )
    return enrich(new_visits.drop(*PROVENANCE), build_static_lookup(static_df))


def append_visits(visits: DataFrame, later: DataFrame) -> DataFrame:
    """Union two enriched visit tables by name, keeping duplicates and filling missing columns with nulls."""
    return visits.drop(*PROVENANCE).unionByName(
        later.drop(*PROVENANCE), allowMissingColumns=True
    )


class StaticRefresh:
    """Refreshes the static features of an enriched visit table from the current population table."""

    def __init__(
        self, population: DataFrame, features: Sequence[str], key: str = POPULATION_KEY
    ):
        self._current = {name: f"current_{name}" for name in features}
        static_df = select_static_features(population, key, features).toDF(
            "eid", *self._current.values()
        )
        self._static = build_static_lookup(
            static_df.withColumn("in_population", F.lit(True))
        )

    def apply(self, visits: DataFrame) -> DataFrame:
        """Return all visits, overwriting matched patients' static features with population values, including nulls."""

        def build_update_expr(name: str) -> str:
            if name not in self._current:
                return quoted(name)
            return f"if(in_population, {quoted(self._current[name])}, {quoted(name)}) AS {quoted(name)}"

        return enrich(visits, self._static).selectExpr(
            *map(build_update_expr, visits.columns)
        )

    def changes(self, visits: DataFrame) -> DataFrame:
        """Return the new value and changed row count per patient and feature. All missing values compare equal.

        Static values rarely vary across a patient's visits, so each distinct combination is compared only once.
        """
        diff_sql = ", ".join(
            f"if({finite_sql(name)} <=> {finite_sql(current)}, NULL,"
            f" struct({text_literal(name)} AS feature, {finite_sql(current)} AS new_value))"
            for name, current in self._current.items()
        )
        diffs = F.expr(
            f"cast(array({diff_sql}) AS array<struct<feature: string, new_value: double>>)"
        )
        value_counts = enrich(
            visits.groupBy("eid", *map(quoted, self._current)).count(), self._static
        )
        changed = value_counts.filter("in_population").select(
            "eid", "count", F.inline(F.array_compact(diffs))
        )
        return changed.groupBy("eid", "feature").agg(
            F.max("new_value").alias("new_value"),
            F.sum("count").alias("n_rows_changed"),
        )
