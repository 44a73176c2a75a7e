"""Visit timelines for assigned patients, relative to each patient's diagnosis date.

Timelines are the shared input to the sequence, analysis, graph and model jobs. The wide visit
table is projected to the columns a job needs before any join or shuffle.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Hashable
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.codes import code_ids
from prodrome.layout import KEYS, VisitLayout
from prodrome.operators.cleaning import filter_valid_rows, with_numeric_features
from prodrome.operators.cohort import ASSIGNMENT_COLUMNS, assign_disease
from prodrome.operators.datasets import is_before_diagnosis
from prodrome.operators.joins import Lookup
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import materialize

# Models are evaluated on patients diagnosed on or after this date and trained only on earlier ones.
HOLDOUT_START_DATE = datetime.date(2019, 1, 1)


def is_held_out(holdout_start: datetime.date = HOLDOUT_START_DATE) -> Column:
    """Return whether a patient was diagnosed in the holdout period and is excluded from training."""
    return F.col("diagnosis_event_dt") >= F.lit(holdout_start.isoformat()).cast("date")


def lead_days() -> Column:
    """Return the number of days from a visit to the diagnosis."""
    return F.datediff("diagnosis_event_dt", "event_dt")


class Timelines:
    """Visits joined to each patient's disease assignment, always at day granularity.

    A patient's *history* is their valid visits strictly before diagnosis. A patient is eligible if and
    only if they have a history, so jobs that use histories need no separate scan to find first visits.
    """

    def __init__(
        self, outcomes: DataFrame, visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY
    ):
        self.spark = visits.sparkSession
        self.spec = spec.in_whole_days()
        self.outcomes = outcomes
        self.valid_visits = filter_valid_rows(with_numeric_features(visits), self.spec)
        self.layout = VisitLayout(visits.columns, spec)
        self.codes = self.layout.kept
        self._assigned: Lookup | None = None
        self._assigning = Lock()
        self._stored: dict[Hashable, DataFrame] = {}

    @property
    def assigned(self) -> Lookup:
        """Lookup of each assigned patient's disease and diagnosis date, built once even under concurrent access."""
        with self._assigning:
            if self._assigned is None:
                self._assigned = Lookup.build(
                    assign_disease(self.outcomes, self.spec).select(*ASSIGNMENT_COLUMNS)
                )
            return self._assigned

    def stored(self, transform: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        """Materialize ``transform(self, *args)`` once as a scratch table, so later jobs skip the wide visit scan."""
        if (transform, args) not in self._stored:
            self._stored[transform, args] = materialize(
                transform(self, *args), "derived"
            )
        return self._stored[transform, args]

    def visits(self, *columns: Column) -> DataFrame:
        """Return all valid visits of assigned patients, with the keys, the given columns and the assignment."""
        return self.assigned.attach(self.valid_visits.select(*KEYS, *columns))

    def history(self, *columns: Column) -> DataFrame:
        """Return the rows of `visits` that precede the diagnosis."""
        return self.visits(*columns).filter(is_before_diagnosis())

    def history_days(self) -> DataFrame:
        """Return one row per eligible patient and history date, with ``n_visits`` and merged ``code_bits``.

        Each patient has at most one row per day, so per-patient windows and collected lists stay bounded.
        """
        grouped_by_day = self.history(self.codes.packed()).groupBy(
            *ASSIGNMENT_COLUMNS, "event_dt"
        )
        return grouped_by_day.agg(
            F.count("*").alias("n_visits"), self.codes.merged().alias("code_bits")
        )

    def history_codes(self) -> DataFrame:
        """Return one row per eligible patient with their history's ``code_ids``, sorted ascending and possibly empty."""
        grouped_by_patient = self.history(self.codes.packed()).groupBy(
            *ASSIGNMENT_COLUMNS
        )
        return grouped_by_patient.agg(code_ids(self.codes.merged()).alias("code_ids"))
