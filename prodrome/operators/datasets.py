"""Label visits to build the multiclass dataset, the case/control datasets and the label tables.

Each dataset requires one scan of the visits and one join with a per-patient table. Rows are never
deduplicated or synthesized, and features pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.labels import explode_diseases
from prodrome.functions.wide import quoted, select_by_name
from prodrome.layout import VisitLayout, require_unique_columns
from prodrome.operators.cleaning import drop_leakage_columns, filter_valid_rows
from prodrome.operators.cohort import join_assigned_with_first_visit
from prodrome.operators.joins import Lookup, RowReducer
from prodrome.operators.shaping import short_form
from prodrome.spec import FIBROSIS_STUDY, StudySpec

X_ROW = "x_row"
Y_ROW = "y_row"
CONTROL = "control"

MULTICLASS_COLUMNS = (
    "eid",
    "event_dt",
    "diagnosis_event_dt",
    "first_raw_event_dt",
    "record_type",
    "disease",
    "class_id",
)
CASE_CONTROL_COLUMNS = ("target", "eid", "event_dt", "y_label", "record_type")
ROLE_COLUMNS = ("diagnosis_event_dt", "disease", "eligible")


def is_before_diagnosis() -> Column:
    """Return whether a visit is strictly before the diagnosis date."""
    return F.col("event_dt") < F.col("diagnosis_event_dt")


def is_on_diagnosis_day() -> Column:
    """Return whether a visit is on the diagnosis date."""
    return F.col("event_dt") == F.col("diagnosis_event_dt")


def is_on_or_before_diagnosis() -> Column:
    """Return whether a visit is on or before the diagnosis date, the cutoff for case rows."""
    return F.col("event_dt") <= F.col("diagnosis_event_dt")


def is_target_disease() -> Column:
    """Return whether a row's target is the patient's assigned disease."""
    return F.col("target") == F.col("disease")


def has_record_type(record_type: str) -> Column:
    """Return whether a dataset row has the given record type."""
    return F.col("record_type") == record_type


def _case_record_type() -> Column:
    return F.when(is_before_diagnosis(), X_ROW).otherwise(Y_ROW)


def point_in_time_join(
    visits: DataFrame, cohort: Lookup, shrink: RowReducer | None = None
) -> DataFrame:
    """Join valid visits to the cohort, keeping those before (``x_row``) or on (``y_row``) the diagnosis date."""
    return (
        cohort.attach(visits, shrink=shrink)
        .filter(is_on_or_before_diagnosis())
        .withColumn("record_type", _case_record_type())
    )


def multiclass_layout(
    labelled: DataFrame, features: Sequence[str], spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Select `MULTICLASS_COLUMNS`, one flag named after each disease, and the features, in that order."""
    flag_exprs = (
        f"{quoted(disease.flag)} AS {quoted(disease.name)}" for disease in spec.diseases
    )
    return labelled.selectExpr(*MULTICLASS_COLUMNS, *flag_exprs, *map(quoted, features))


def multiclass_rows(
    visits: DataFrame,
    cohort: Lookup,
    spec: StudySpec = FIBROSIS_STUDY,
    pack: RowReducer | None = None,
) -> DataFrame:
    """Build the multiclass dataset: the cohort's labelled visits up to diagnosis, without target codes.

    Every row includes the label, flags and diagnosis date. To avoid target leakage, train only on the
    columns from `get_feature_columns`. ``pack`` replaces the features with a single ``joined`` column.
    """
    features = VisitLayout(visits.columns, spec).features
    require_unique_columns(
        [*MULTICLASS_COLUMNS, *spec.names, *features], "the multiclass dataset"
    )
    labelled = point_in_time_join(
        drop_leakage_columns(filter_valid_rows(visits, spec), spec), cohort, pack
    )
    return multiclass_layout(labelled, ["joined"] if pack else features, spec)


def get_feature_columns(
    dataset: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> list[str]:
    """Return the columns of a multiclass or case/control dataset that are safe to train on."""
    excluded_columns = {*MULTICLASS_COLUMNS, *CASE_CONTROL_COLUMNS, *spec.names}
    return [
        name
        for name in VisitLayout(dataset.columns, spec).features
        if name not in excluded_columns
    ]


def to_multiclass_short_form(
    dataset: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return the multiclass dataset with comma-separated flags and features in short form."""
    return short_form(
        dataset.withColumn("flags", F.concat_ws(",", *spec.names)),
        *MULTICLASS_COLUMNS,
        "flags",
    )


def build_patient_roles(
    outcomes: DataFrame, visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return the assigned patients with the `ROLE_COLUMNS` needed to build the case/control datasets."""
    return join_assigned_with_first_visit(outcomes, visits, spec).select(
        "eid", *ROLE_COLUMNS
    )


def visits_with_roles(
    visits: DataFrame,
    roles: Lookup,
    spec: StudySpec = FIBROSIS_STUDY,
    pack: RowReducer | None = None,
) -> DataFrame:
    """Return one row per valid visit of an assigned patient, without target codes. See `multiclass_rows` for ``pack``."""
    features = VisitLayout(visits.columns, spec).features
    require_unique_columns(
        [*CASE_CONTROL_COLUMNS, *ROLE_COLUMNS, *features], "the case/control dataset"
    )
    return roles.attach(
        drop_leakage_columns(filter_valid_rows(visits, spec), spec), shrink=pack
    )


def route_to_targets(
    assigned_visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Explode each row of `visits_with_roles` into one row per ``target`` dataset it belongs to.

    An eligible patient is a case for their own disease, with visits after the diagnosis date dropped.
    For every other disease a patient is a control with all their visits, regardless of eligibility.
    The explode runs last, so the replicated rows are never joined or shuffled.
    """
    features = [
        name
        for name in assigned_visits.columns
        if name not in CASE_CONTROL_COLUMNS + ROLE_COLUMNS
    ]
    exploded = assigned_visits.withColumn("target", explode_diseases(spec))
    labelled = exploded.filter(
        ~is_target_disease() | (F.col("eligible") & is_on_or_before_diagnosis())
    ).withColumns(
        {
            "y_label": is_target_disease().cast("int"),
            "record_type": F.when(is_target_disease(), _case_record_type()).otherwise(
                CONTROL
            ),
        }
    )
    return select_by_name(labelled, [*CASE_CONTROL_COLUMNS, *features])


def build_case_control_rows(
    visits: DataFrame, roles: Lookup, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Build all case/control datasets as one DataFrame, with ``target`` identifying each dataset's disease.

    Only cases are truncated at diagnosis, so the length of a patient's history can leak the label.
    """
    return route_to_targets(visits_with_roles(visits, roles, spec), spec)


def label_tables(assigned: DataFrame, spec: StudySpec = FIBROSIS_STUDY) -> DataFrame:
    """Return one binary label per assigned patient and disease, with the diagnosis date as ``event_dt``."""
    return assigned.withColumn("target", explode_diseases(spec)).select(
        "target",
        "eid",
        F.col("diagnosis_event_dt").alias("event_dt"),
        is_target_disease().cast("int").alias("y_label"),
    )
