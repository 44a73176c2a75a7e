"""Study configuration: the target diseases, in class order, and the diagnosis codes that identify each one."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from prodrome.functions.parsing import OTHER_DATE_FORMATS

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class Disease:
    """A disease and its diagnosis codes, formatted as column names (upper case, no dot)."""

    name: str
    codes: tuple[str, ...]

    def __post_init__(self) -> None:
        if not _VALID_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(
                f"disease name {self.name!r} cannot name a column and a folder"
            )

    @property
    def flag(self) -> str:
        """The name of this disease's flag column in a cleaned outcome table."""
        return self.name.lower()


@dataclass(frozen=True)
class StudySpec:
    """A study's target diseases and accepted date formats.

    A disease's index in ``diseases`` is its class id and breaks ties between flags.
    ``extra_date_forms`` lists formats to accept besides year-month-day. With ``keep_time_of_day``,
    cohorts and datasets compare timestamps, so a visit earlier on the diagnosis day counts as history.
    """

    diseases: tuple[Disease, ...]
    extra_date_forms: tuple[str, ...] = ()
    keep_time_of_day: bool = False

    def __post_init__(self) -> None:
        if not self.diseases or len(set(self.flags)) < len(self.diseases):
            raise ValueError("a study needs at least one disease, and no name twice")
        unknown_formats = sorted(set(self.extra_date_forms) - set(OTHER_DATE_FORMATS))
        if unknown_formats:
            raise ValueError(
                f"unknown date forms {unknown_formats}; choose from {list(OTHER_DATE_FORMATS)}"
            )

    @classmethod
    def from_json(cls, text: str) -> StudySpec:
        """Parse ``{"diseases": {name: [code, ...]}}`` plus any optional fields. Codes may contain dots."""
        settings = json.loads(text)
        diseases = tuple(
            Disease(name, tuple(code.replace(".", "").upper() for code in codes))
            for name, codes in settings["diseases"].items()
        )
        return cls(
            diseases,
            tuple(settings.get("extra_date_forms", ())),
            settings.get("keep_time_of_day", False),
        )

    def to_json(self) -> str:
        return json.dumps(
            {
                **vars(self),
                "diseases": {disease.name: disease.codes for disease in self.diseases},
            }
        )

    def in_whole_days(self) -> StudySpec:
        """Return this spec at day granularity: any accepted timestamps are truncated to dates."""
        if not self.keep_time_of_day:
            return self
        return StudySpec(self.diseases, ("timestamp", *self.extra_date_forms))

    @property
    def names(self) -> list[str]:
        return [disease.name for disease in self.diseases]

    @property
    def flags(self) -> list[str]:
        return [disease.flag for disease in self.diseases]

    @property
    def target_codes(self) -> dict[str, str]:
        """A mapping from each code that would leak a label to its disease name."""
        return {
            code: disease.name for disease in self.diseases for code in disease.codes
        }


# The seven fibrotic diseases, in class order, with the ICD-10 codes that define them.
FIBROSIS_STUDY = StudySpec(
    diseases=(
        Disease("CKD", ("N18", "N181", "N182", "N183", "N184", "N185", "N189")),
        Disease(
            "Cardiac_Fibrosis", ("I40", "I409", "I420", "I423", "I424", "I425", "I514")
        ),
        Disease("MASH", ("K74", "K746", "K75", "K758", "K7581")),
        Disease(
            "Pulmonary_fibrosis",
            ("J841", "J8410", "J84112", "J8417", "J848", "J8489", "J849"),
        ),
        Disease(
            "SSc_Connective_Tissue", ("M34", "M340", "M341", "M342", "M348", "M349")
        ),
        Disease("Crohns_Disease", ("K50", "K501", "K508", "K509")),
        Disease("Fibrosis_of_Skin", ("L905", "L91", "L910")),
    )
)
