"""Match each case to the nearest controls who were under observation and undiagnosed at the case's diagnosis.

A *candidate* has the same matching feature values as the case, is assigned a different disease, and
was first seen before the case's diagnosis and diagnosed after it. Controls are the candidates whose
first visit is nearest to the case's, with ties broken by lowest ID. Controls can be reused across cases.

Case-candidate pairs are never enumerated. Each group with the same features, disease and first visit is
pruned to the few patients a case could select, so the date range bounds the candidates per stratum. A
stratum's cases are split into slices, and each slice runs a nearest-neighbour search on first visit date.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.batches import register_pickle_by_value
from prodrome.functions.codes import code_ids
from prodrome.functions.parsing import is_finite
from prodrome.functions.wide import columns_to_array
from prodrome.operators.joins import Lookup
from prodrome.operators.timelines import Timelines
from prodrome.storage import materialize

_MATCHED_SETS_SCHEMA = (
    "case_eid string, match_no int, target string, cutoff_dt date, eid string"
)
_NO_MATCH = np.iinfo(np.int64).max


def matched_sets(
    timelines: Timelines,
    static_df: DataFrame,
    features: Sequence[str],
    n_controls: int = 4,
    cases_per_slice: int = 500_000,
) -> DataFrame:
    """Return one row per eligible case (``case_eid``) and matched set member (``eid``); ``match_no`` 0 is the case.

    ``n_visits`` and ``codes`` summarize each member's visits before ``cutoff_dt``, the case's diagnosis date.
    Patients missing any matching feature in ``static_df`` (from `select_static_features`) are not matched.
    """
    codes = timelines.codes
    by_day = timelines.visits(codes.packed()).groupBy(
        "eid", "disease", "diagnosis_event_dt", "event_dt"
    )
    daily_visits = materialize(
        by_day.agg(F.count("*").alias("n_visits"), codes.merged().alias("code_bits")),
        "days",
    )
    values = columns_to_array(features)
    # Adding 0.0 normalizes -0.0 to 0.0 so both produce the same stratum key.
    stratum = F.when(
        F.forall(values, is_finite),
        F.transform(values, lambda value: value + 0.0).cast("string"),
    )
    first_visits = daily_visits.groupBy("eid", "disease", "diagnosis_event_dt").agg(
        F.min("event_dt").alias("first_dt")
    )
    patients = materialize(
        first_visits.join(
            static_df.select("eid", stratum.alias("stratum")), "eid", "left"
        ),
        "patients",
    )

    cases = patients.filter(F.col("first_dt") < F.col("diagnosis_event_dt"))
    case_rows = cases.select("eid", F.lit(0), "disease", "diagnosis_event_dt", "eid")
    members = materialize(
        _match_controls(cases, patients, n_controls, cases_per_slice).union(case_rows),
        "members",
    )

    # Interleave cutoff rows with each member's daily visits so running totals give the history before each cutoff.
    cutoffs = members.select(
        "eid", "cutoff_dt", F.col("cutoff_dt").alias("event_dt")
    ).distinct()
    window = Window.partitionBy("eid").orderBy("event_dt", F.col("cutoff_dt").isNull())
    totals = cutoffs.unionByName(daily_visits, allowMissingColumns=True).select(
        "eid",
        "cutoff_dt",
        F.sum("n_visits").over(window).alias("n_visits"),
        codes.running(window).alias("code_bits"),
    )
    enriched = Lookup.build(
        totals.filter(F.col("cutoff_dt").isNotNull()), ["eid", "cutoff_dt"]
    ).attach(members)
    return enriched.select(
        *members.columns, "n_visits", codes.names(code_ids("code_bits")).alias("codes")
    )


def _match_controls(
    cases: DataFrame, patients: DataFrame, n_controls: int, cases_per_slice: int
) -> DataFrame:
    slice_counts = cases.groupBy("stratum").agg(
        F.ceil(F.count("*") / cases_per_slice).alias("n_slices")
    )
    strata = Lookup.build(slice_counts, ["stratum"])
    salted_cases = strata.attach(cases).withColumn(
        "slice_no", F.pmod(F.xxhash64("eid"), F.col("n_slices"))
    )
    candidates = strata.attach(_prune_candidates(patients, n_controls))
    replicated = candidates.withColumn(
        "slice_no", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )

    def match_slice(slice_cases: pa.Table, slice_candidates: pa.Table) -> pa.Table:
        return _find_nearest_controls(
            slice_cases, slice_candidates.sort_by("eid"), n_controls
        )

    # Both sides share lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
    left, right = (
        df.toDF(*df.columns).groupBy("stratum", "slice_no")
        for df in (salted_cases, replicated)
    )
    return left.cogroup(right).applyInArrow(match_slice, _MATCHED_SETS_SCHEMA)


def _prune_candidates(patients: DataFrame, n_controls: int) -> DataFrame:
    """Drop a candidate if ``n_controls`` others in its group have a lower ID and the same or a later diagnosis date."""
    group_keys = ["stratum", "disease", "first_dt"]
    rank = F.row_number().over(
        Window.partitionBy(*group_keys, "diagnosis_event_dt").orderBy("eid")
    )
    ranked = (
        patients.filter(F.col("stratum").isNotNull())
        .withColumn("rank", rank)
        .filter(F.col("rank") <= n_controls)
    )
    sort_key = F.struct(-F.unix_date("diagnosis_event_dt"), "eid", "diagnosis_event_dt")

    def append_if_selectable(acc: Column, patient: Column) -> Column:
        n_lower_ids = F.size(F.filter(acc, lambda other: other["eid"] < patient["eid"]))
        return F.when(n_lower_ids < n_controls, F.array_append(acc, patient)).otherwise(
            acc
        )

    grouped = ranked.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(sort_key)).alias("listed")
    )
    candidates = F.aggregate("listed", F.slice("listed", 1, 0), append_if_selectable)
    return grouped.select(*group_keys, F.inline(candidates)).select(
        *group_keys, "eid", "diagnosis_event_dt"
    )


def _find_nearest_controls(
    cases: pa.Table, candidates: pa.Table, n_controls: int
) -> pa.Table:
    """Find the nearest controls for cases in one stratum. ``candidates`` must be sorted by ascending ID."""
    (case_first_dt, cutoff_dt), (first_dt, diagnosis_dt) = (
        [
            table[name].cast(pa.int32()).to_numpy().astype(np.int64)
            for name in ("first_dt", "diagnosis_event_dt")
        ]
        for table in (cases, candidates)
    )
    # A score packs the distance in days (high 32 bits) and the candidate index (low 32 bits); lower is better.
    scores = np.full((len(cases), 2, n_controls), _NO_MATCH)
    for target in cases["disease"].unique():
        case_idx = np.flatnonzero(pc.equal(cases["disease"], target))
        candidate_idx = np.flatnonzero(pc.not_equal(candidates["disease"], target))
        for direction_idx, (direction, side) in enumerate([(1, "left"), (-1, "right")]):
            sorted_idx = candidate_idx[
                np.argsort(direction * first_dt[candidate_idx], kind="stable")
            ]
            pos = np.searchsorted(
                direction * first_dt[sorted_idx],
                direction * case_first_dt[case_idx],
                side,
            )
            range_max = _build_range_max_table(diagnosis_dt[sorted_idx])
            for k in range(n_controls):
                pos = _find_first_above(range_max, pos, cutoff_dt[case_idx])
                matched = case_idx[pos < len(sorted_idx)]
                controls = sorted_idx[pos[pos < len(sorted_idx)]]
                score = (
                    np.abs(first_dt[controls] - case_first_dt[matched]) << 32 | controls
                )
                scores[matched, direction_idx, k] = np.where(
                    first_dt[controls] < cutoff_dt[matched], score, _NO_MATCH
                )
                pos = np.minimum(pos + 1, len(sorted_idx))
    best_scores = np.sort(scores.reshape(len(cases), 2 * n_controls))[:, :n_controls]
    case_idx, ranks = np.nonzero(best_scores < _NO_MATCH)
    return pa.table(
        {
            "case_eid": cases["eid"].take(case_idx),
            "match_no": (ranks + 1).astype(np.int32),
            "target": cases["disease"].take(case_idx),
            "cutoff_dt": cases["diagnosis_event_dt"].take(case_idx),
            "eid": candidates["eid"].take(best_scores[case_idx, ranks] & 0xFFFFFFFF),
        }
    )


def _build_range_max_table(values: np.ndarray) -> list[np.ndarray]:
    """Build a sparse table where ``[n][i]`` is the max of ``values[i : i + 2**n]``, with a max-int end sentinel."""
    levels = [np.append(values, np.iinfo(np.int32).max).astype(np.int32)]
    for level in range(len(values).bit_length()):
        levels.append(np.maximum(levels[-1], np.roll(levels[-1], -(2**level))))
    return levels


def _find_first_above(
    range_max: list[np.ndarray], positions: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each position whose value exceeds the corresponding threshold."""
    for level in reversed(range(len(range_max))):
        positions = positions + 2**level * (range_max[level][positions] <= thresholds)
    return positions


register_pickle_by_value(__name__)
