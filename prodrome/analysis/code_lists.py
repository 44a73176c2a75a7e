"""Evaluate curated lists of label-leaking codes, ``(list_name, disease, icd_code)``, against the visit data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.functions.codes import CodeColumns, code_ids, explode_ids
from prodrome.functions.parsing import icd_column_form
from prodrome.functions.wide import explode_comma_separated, string_array
from prodrome.layout import VisitLayout
from prodrome.operators.cleaning import with_numeric_features
from prodrome.operators.datasets import X_ROW, Y_ROW, has_record_type
from prodrome.operators.joins import Lookup
from prodrome.operators.timelines import Timelines


def normalize_code_lists(code_lists: DataFrame, indicators: CodeColumns) -> DataFrame:
    """Convert codes to column-name format, deduplicate the entries and flag those with an indicator column.

    Matching is sensitive to case and whitespace.
    """
    entries = code_lists.groupBy(
        "list_name", "disease", icd_column_form(F.col("icd_code")).alias("code")
    )
    has_column = F.array_contains(string_array(indicators.codes), F.col("code"))
    return entries.agg(F.count("*").alias("n_entries")).withColumn(
        "has_column", has_column
    )


def compare_code_lists(code_lists: DataFrame, timelines: Timelines) -> DataFrame:
    """Count the history visits and patients affected by removing each list's codes, and the visits left empty."""
    indicators = timelines.layout.indicators
    code = icd_column_form(F.col("icd_code"))
    code_id = (
        F.nullif(F.array_position(string_array(indicators.codes), code), F.lit(0)).cast(
            "int"
        )
        - 1
    )
    codes_by_list = code_lists.groupBy("list_name").agg(
        F.count_distinct(code).cast("int").alias("n_codes"),
        F.collect_set(code_id).alias("listed"),
    )
    lookup = Lookup.build(
        codes_by_list.select(
            "list_name", "listed", F.explode("listed").alias("code_id")
        ),
        ["code_id"],
    )
    visits = timelines.history(indicators.packed()).select(
        "eid", code_ids("code_bits").alias("code_ids")
    )
    # The join yields one row per code shared by a visit and a list. Keep the lowest id to avoid double counting.
    change_counts = (
        lookup.attach(visits.withColumn("code_id", explode_ids("code_ids")))
        .withColumn("removed", F.array_intersect("code_ids", "listed"))
        .filter(F.col("code_id") == F.array_min("removed"))
        .groupBy("list_name")
        .agg(
            F.count("*").alias("n_rows_changed"),
            F.count_distinct("eid").alias("n_patients_changed"),
            F.count_if(F.size("removed") == F.size("code_ids")).alias("n_rows_emptied"),
        )
    )
    list_sizes = codes_by_list.select(
        "list_name", "n_codes", F.size("listed").alias("n_columns")
    )
    return list_sizes.join(change_counts, "list_name", "left").fillna(0)


def find_code_list_leakage(code_lists: DataFrame, dataset: DataFrame) -> DataFrame:
    """For each list entry with a column in a multiclass dataset, count the rows and patients that have the code.

    ``n_own_patients`` counts only patients whose assigned disease matches the entry's disease.
    """
    indicators = VisitLayout(dataset.columns).indicators
    rows = with_numeric_features(dataset).select(
        "eid", "disease", "record_type", indicators.listed().alias("codes")
    )
    counts = (
        rows.withColumn("code", explode_comma_separated("codes"))
        .groupBy("code", F.col("disease").alias("assigned"))
        .agg(
            F.count_if(has_record_type(X_ROW)).alias("n_x_rows"),
            F.count_if(has_record_type(Y_ROW)).alias("n_y_rows"),
            F.count_distinct("eid").alias("n_patients"),
        )
    )
    entries = (
        normalize_code_lists(code_lists, indicators)
        .filter("has_column")
        .join(counts, "code", "left")
    )
    entries = entries.withColumn(
        "n_own_patients",
        F.when(F.col("assigned") == F.col("disease"), F.col("n_patients")),
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("n_x_rows", "n_y_rows", "n_patients", "n_own_patients")
    )
    return entries.groupBy("list_name", "disease", "code").agg(*totals).fillna(0)
