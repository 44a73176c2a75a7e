"""Build matched case/control sets, with all histories in a set truncated at the same index date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.layout import FieldSlot, field_slot
from prodrome.operators.cleaning import with_numeric_features
from prodrome.operators.enrichment import (
    POPULATION_KEY,
    require_unique_patients,
    select_static_features,
)
from prodrome.operators.matching import matched_sets
from prodrome.operators.shaping import with_every
from prodrome.operators.timelines import Timelines
from prodrome.reporting import report
from prodrome.sources.tables import read_inputs, read_table
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import leaving_no_scratch, require_disjoint_paths, write_table

# Population fields for sex and age at recruitment.
SEX_AND_AGE_FIELDS = (FieldSlot(31, 0, 0), FieldSlot(21022, 0, 0))


@leaving_no_scratch
def build_matched_sets(
    spark: SparkSession,
    outcomes: str,
    visits: str,
    population: str,
    output: str,
    population_key: str = POPULATION_KEY,
    match_on: Sequence[str] | None = None,
    n_controls: int = 4,
    spec: StudySpec = FIBROSIS_STUDY,
) -> DataFrame:
    """Match each eligible patient with controls, on sex and age by default, and write the sets as Parquet.

    The case/control datasets truncate only cases at diagnosis, so history length leaks
    label information. Here every member of a set is truncated at the same date.
    """
    require_disjoint_paths(spark, output, outcomes, visits, population)
    population_df = with_numeric_features(read_table(spark, population))
    columns_by_slot = {field_slot(name): name for name in population_df.columns}
    features = match_on or [
        columns_by_slot.get(slot, ".".join(map(str, slot)))
        for slot in SEX_AND_AGE_FIELDS
    ]
    static_df = select_static_features(population_df, population_key, features)
    require_unique_patients(static_df)
    timelines = Timelines(*read_inputs(spark, outcomes, visits, spec), spec)
    written_df = write_table(
        matched_sets(timelines, static_df, features, n_controls), output
    )

    n_cases, n_matched = (
        F.count_if(F.col("match_no") == match_no) for match_no in (0, 1)
    )
    by_target = with_every(written_df, target=spec.names).groupBy("target")
    report(
        "Matched sets",
        by_target.agg(
            n_cases.alias("n_cases"), (n_cases - n_matched).alias("n_without_controls")
        ),
    )
    return written_df
