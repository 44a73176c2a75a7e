"""Expressions that derive labels from the disease flags of an outcome row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodrome.functions.wide import string_array
from prodrome.spec import StudySpec


def sum_flags(spec: StudySpec) -> Column:
    """Sum the flag values. This is not a count: a single 2 gives 2, and 2 and -1 give 1."""
    return F.expr(" + ".join(f"bigint(`{flag}`)" for flag in spec.flags))


def leading_disease(spec: StudySpec) -> Column:
    """Return the disease with the largest flag value, breaking ties by lowest class id."""
    flags = F.array(*spec.flags)
    return disease_name(
        F.array_position(flags, F.array_max(flags)).cast("int") - 1, spec
    )


def single_disease(spec: StudySpec) -> Column:
    """Return a row's disease label, or null if its flag values do not sum to 1."""
    return F.when(sum_flags(spec) == 1, leading_disease(spec))


def flagged_diseases(spec: StudySpec) -> Column:
    """Return the diseases with a positive flag value, in class order."""
    return F.array_compact(
        F.array(*(F.when(F.col(d.flag) > 0, d.name) for d in spec.diseases))
    )


def class_id(disease: Column, spec: StudySpec) -> Column:
    """Look up a disease's class id, or null for an unknown name. Ids depend only on the spec, never on the data."""
    map_entries = ", ".join(f"'{name}', {i}" for i, name in enumerate(spec.names))
    return F.try_element_at(F.expr(f"map({map_entries})"), disease)


def disease_name(class_id: Column, spec: StudySpec) -> Column:
    """Look up a disease name by its class id."""
    return F.get(string_array(spec.names), class_id)


def explode_diseases(spec: StudySpec) -> Column:
    """Explode each row into one row per disease name."""
    return F.explode(string_array(spec.names))
