"""Date-ordered visit sequences for sequence models. Sequences are never truncated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.functions.codes import code_ids
from prodrome.functions.labels import explode_diseases
from prodrome.functions.wide import quoted
from prodrome.operators.datasets import is_target_disease
from prodrome.operators.joins import Lookup
from prodrome.operators.ordering import with_row_number
from prodrome.operators.timelines import Timelines, lead_days
from prodrome.storage import materialize


def visit_sequences(
    timelines: Timelines, features: Sequence[str] = (), with_diagnosis_day: bool = False
) -> DataFrame:
    """Build each patient's numbered input sequence for each case/control study, one row per visit.

    Each row lists the visit's active codes and includes the columns named in ``features``.
    Cases contribute their history, optionally with the diagnosis day; controls contribute all visits.
    The history is a prefix of the full record, so visits are numbered once before being exploded by
    study. Row numbers are global, which allows one patient's visits to span multiple tasks.
    """
    feature_columns = [F.col(quoted(name)) for name in features]
    visits = timelines.visits(timelines.codes.listed().alias("codes"), *feature_columns)
    visit_codes = visits.select(
        "eid",
        "event_dt",
        "codes",
        "disease",
        lead_days().alias("lead_days"),
        *feature_columns,
    )
    is_case_row = F.col("lead_days") >= (0 if with_diagnosis_day else 1)
    numbered_visits = with_row_number(
        materialize(visit_codes, "visit-codes"), ["eid", "event_dt", "codes"]
    )
    patient_stats = Lookup.build(
        numbered_visits.groupBy("eid").agg(
            F.min("row_no").alias("first_row_no"),
            F.count("*").alias("n_visits"),
            F.count_if(is_case_row).alias("n_case_rows"),
            (F.max("lead_days") > 0).alias("eligible"),
        )
    )
    visits_by_target = patient_stats.attach(numbered_visits).withColumn(
        "target", explode_diseases(timelines.spec)
    )
    return visits_by_target.filter(
        ~is_target_disease() | (F.col("eligible") & is_case_row)
    ).select(
        "target",
        "eid",
        (F.col("row_no") - F.col("first_row_no") + 1).alias("seq_no"),
        is_target_disease().cast("int").alias("y_label"),
        "event_dt",
        "codes",
        F.when(is_target_disease(), F.col("n_case_rows"))
        .otherwise(F.col("n_visits"))
        .alias("seq_length"),
        *feature_columns,
    )


def build_day_sequences(timelines: Timelines) -> DataFrame:
    """Collect each eligible patient's history into a date-ordered ``days`` array of ``(event_dt, codes)``.

    Visits are aggregated by day first, so row size grows with the number of days rather than visits.
    """
    daily_codes = timelines.history_days().withColumn(
        "codes", timelines.codes.names(code_ids("code_bits"))
    )
    sorted_days = F.sort_array(F.collect_list(F.struct("event_dt", "codes")))
    return daily_codes.groupBy("eid", "class_id").agg(sorted_days.alias("days"))


def serialize_day_sequences(sequences: DataFrame) -> DataFrame:
    """Serialize `build_day_sequences` output for flat files, e.g. ``2001-02-03:A064,B222;2001-05-09:``."""
    day_strings = F.transform(
        "days",
        lambda day: F.concat(day["event_dt"].cast("string"), F.lit(":"), day["codes"]),
    )
    return sequences.select(
        "eid",
        "class_id",
        F.size("days").alias("n_days"),
        F.array_join(day_strings, ";").alias("day_sequence"),
    )
