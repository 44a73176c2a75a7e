"""Classify the columns of a visit table by role. Only the keys are fixed; the rest is inferred from the schema."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from prodrome.errors import InputError
from prodrome.functions.codes import CodeColumns
from prodrome.spec import FIBROSIS_STUDY, Disease, StudySpec

KEYS = ("eid", "event_dt")

# Row provenance columns. These are never used as features.
PROVENANCE = ("batch_no", "micro_batch", "file_name", "line_no", "load_audit")

_INDICATOR = re.compile(r"[A-Za-z][0-9][0-9A-Za-z]*")
_STATIC_FEATURE = re.compile(r"(?:f[._])?([0-9]+)[._]([0-9]+)[._]([0-9]+)")


class FieldSlot(NamedTuple):
    """A parsed static feature name: field ID, assessment instance and answer index."""

    field_id: int
    instance_no: int
    slot_no: int


def field_slot(name: str) -> FieldSlot | None:
    """Parse a name like ``6142.0.1``, ``f.6142.0.1`` or ``f_6142_0_1``. Return None for any other format."""
    match = _STATIC_FEATURE.fullmatch(name)
    return FieldSlot(*map(int, match.groups())) if match else None


def first_column_per_field(columns: Iterable[str]) -> list[str]:
    """Return the first static column of each field, the usual layout of population features in visit tables."""
    first_by_field: dict[int, str] = {}
    for name in columns:
        if slot := field_slot(name):
            first_by_field.setdefault(slot.field_id, name)
    return list(first_by_field.values())


class VisitLayout:
    """The columns of a visit table, grouped by role.

    Attributes:
        indicators: all diagnosis indicators.
        leaking: indicators of target codes. Codes must match in full, so ``I421`` is not included.
        kept: indicators of non-target codes.
        static: static features, in table order.
        features: all columns allowed as model inputs, in table order.
        other: pass-through features that are neither indicators nor static.
    """

    def __init__(self, columns: Sequence[str], spec: StudySpec = FIBROSIS_STUDY):
        target_codes = spec.target_codes
        value_columns = [name for name in columns if name not in KEYS + PROVENANCE]
        self.indicators = CodeColumns(
            name for name in value_columns if _INDICATOR.fullmatch(name)
        )
        self.leaking = CodeColumns(
            name for name in value_columns if name.upper() in target_codes
        )
        self.kept = CodeColumns(
            name for name in self.indicators.columns if name.upper() not in target_codes
        )
        self.static = [name for name in value_columns if field_slot(name)]
        self.features = [
            name for name in value_columns if name.upper() not in target_codes
        ]
        self.other = [
            name
            for name in self.features
            if not (_INDICATOR.fullmatch(name) or field_slot(name))
        ]

    def revealing(self, disease: Disease) -> CodeColumns:
        """Return the indicators that leak the label for the given disease."""
        return CodeColumns(
            name for name in self.leaking.columns if name.upper() in disease.codes
        )


def require_columns(
    columns: Iterable[str], required: Iterable[str], table: str
) -> None:
    """Raise an `InputError` listing any required columns missing from the table."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise InputError(f"{table} lacks required columns: {', '.join(missing)}")


def require_unique_columns(columns: Iterable[str], table: str) -> None:
    """Raise an `InputError` listing any duplicate column names, ignoring case as Spark does."""
    counts = Counter(name.lower() for name in columns)
    duplicates = sorted(name for name, count in counts.items() if count > 1)
    if duplicates:
        raise InputError(
            f"{table} has these column names more than once: {', '.join(duplicates)}"
        )


def resolve_flag_columns(
    columns: Sequence[str], spec: StudySpec, table: str = "the outcome table"
) -> list[str]:
    """Return an outcome table's flag columns in class order, accepting original or lowercase disease names."""
    flag_columns = [
        disease.flag if disease.flag in columns else disease.name
        for disease in spec.diseases
    ]
    require_columns(columns, [*KEYS, *flag_columns], table)
    return flag_columns
