"""Read input tables by path or from a study's data folder."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from prodrome.layout import KEYS, resolve_flag_columns, require_columns
from prodrome.operators.cleaning import trim_column_names, with_numeric_features
from prodrome.operators.enrichment import POPULATION_KEY
from prodrome.operators.timelines import Timelines
from prodrome.sources.csv_files import scan_csv
from prodrome.sources.lines import unpack_lines
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import exists, join_path, create_scratch_folder

STUDY_SPEC_CONF = "spark.prodrome.studySpec"
POPULATION_KEY_CONF = "spark.prodrome.populationKey"


def read_table(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    keep_order: bool = False,
) -> DataFrame:
    """Read a Parquet or CSV file or folder. Raises `InputError` listing any missing required columns."""
    if not is_parquet(spark, path):
        return scan_csv(spark, path, required, keep_order=keep_order)
    df = trim_column_names(spark.read.parquet(path))
    require_columns(df.columns, required, path)
    return df


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read a visit table, which must have ``eid`` and ``event_dt`` columns."""
    return read_table(spark, path, KEYS)


def read_outcomes(
    spark: SparkSession, path: str, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Read an outcome table, which must have ``eid``, ``event_dt`` and one flag column per disease.

    ``row_seq`` breaks ties between equal dates. For CSV files without it, it is derived from line order.
    """
    df = read_table(spark, path, keep_order=True)
    resolve_flag_columns(df.columns, spec, path)
    return df


def read_inputs(
    spark: SparkSession, outcomes_path: str, visits_path: str, spec: StudySpec
) -> tuple[DataFrame, DataFrame]:
    """Read the outcome and visit tables, validating the columns of both before any visit data is scanned."""
    return read_outcomes(spark, outcomes_path, spec), read_visits(spark, visits_path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path holds Parquet, based on its extension or, failing that, that of a file inside it."""
    name = path.rstrip("/")
    if name.endswith((".parquet", ".csv")):
        return name.endswith(".parquet")
    sample_file = spark.read.format("binaryFile").load(path).select("path").first()
    return sample_file is not None and sample_file["path"].endswith(".parquet")


class StudyTables:
    """Lazily loaded tables from a folder with one ``<name>.parquet`` or ``<name>.csv`` per table.

    The study is configured by the session's ``spark.prodrome.studySpec`` (JSON) and ``spark.prodrome.populationKey``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.spec = StudySpec.from_json(
            spark.conf.get(STUDY_SPEC_CONF, FIBROSIS_STUDY.to_json())
        )
        self.population_key = spark.conf.get(POPULATION_KEY_CONF, POPULATION_KEY)

    def path(self, name: str) -> str:
        parquet_path, csv_path = (
            join_path(self.folder, f"{name}.{suffix}") for suffix in ("parquet", "csv")
        )
        return (
            csv_path
            if not exists(self.spark, parquet_path) and exists(self.spark, csv_path)
            else parquet_path
        )

    def table(self, name: str, required: Iterable[str] = ()) -> DataFrame:
        return with_numeric_features(read_table(self.spark, self.path(name), required))

    def unpacked(self, name: str) -> str:
        """Unpack a table of archived lines into text files in a scratch folder and return its path."""
        folder = create_scratch_folder(self.spark, name)
        unpack_lines(self.table(name), folder)
        return folder

    @cached_property
    def visits(self) -> DataFrame:
        """Coded visits, merged with static features."""
        return self.table("visits", KEYS)

    @cached_property
    def new_visits(self) -> DataFrame:
        """Incremental visit deliveries, without static features."""
        return self.table("new_visits", KEYS)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Diagnosis events for the study's diseases, by patient and date."""
        return read_outcomes(self.spark, self.path("outcomes"), self.spec)

    @cached_property
    def new_outcomes(self) -> DataFrame:
        """Incremental outcome deliveries."""
        return read_outcomes(self.spark, self.path("new_outcomes"), self.spec)

    @cached_property
    def population(self) -> DataFrame:
        """Static features, one row per patient, with the key column renamed to `POPULATION_KEY`."""
        return self.table("population", [self.population_key]).withColumnRenamed(
            self.population_key, POPULATION_KEY
        )

    @cached_property
    def timelines(self) -> Timelines:
        return Timelines(self.outcomes, self.visits, self.spec)
