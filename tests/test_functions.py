"""Tests for column expressions, using synthetic edge-case strings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from prodrome import FIBROSIS_STUDY, Disease, StudySpec
from prodrome.functions import labels, parsing
from prodrome.functions.codes import CodeColumns, code_count, code_ids
from prodrome.functions.wide import number_array, string_array
from prodrome.layout import VisitLayout, first_column_per_field


def evaluate(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parse_date_accepts_only_valid_year_month_day(spark):
    valid = {
        "2002-9-3": "2002-09-03",
        " 2016-02-29 ": "2016-02-29",
        "0001-01-01": "0001-01-01",
    }
    invalid = [
        None,
        "",
        "2002",
        "2015-02-29",
        "0000-01-01",
        "2002-09-03 10:00:00",
        "2002-09-03\n",
        "20020903",
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert (
        evaluate(spark, lambda text: parsing.parse_date(text).cast("string"), expected)
        == expected
    )


def test_parse_date_accepts_extra_formats_only_when_enabled(spark):
    expected = {
        "2002-9-3": "2002-09-03",
        "03/09/2002": "2002-09-03",
        "31/04/2002": None,
        "20020903": None,
    }
    assert (
        evaluate(
            spark,
            lambda text: parsing.parse_date(text, ["day_first"]).cast("string"),
            expected,
        )
        == expected
    )


def test_flag_value_truncates_and_defaults_invalid_input_to_zero(spark):
    numbers = {
        "1": 1,
        " 1.9 ": 1,
        "1e0": 1,
        ".9": 0,
        "-0.9": 0,
        "-1": -1,
        "2": 2,
        "2147483647": 2147483647,
    }
    expected = {
        **numbers,
        **dict.fromkeys(
            [None, "", "yes", "inf", "NaN", "1f", "0x1", "2147483648", "1e400"], 0
        ),
    }
    assert evaluate(spark, parsing.flag_value, expected) == expected


def test_icd_column_form_removes_only_dots(spark):
    expected = {"I40.9": "I409", "I40.0": "I400", "N18": "N18", " k74.5": " k745"}
    assert evaluate(spark, parsing.icd_column_form, expected) == expected


def test_class_ids_are_fixed(spark):
    expected = {"CKD": 0, "MASH": 2, "Fibrosis_of_Skin": 6, "ckd": None, None: None}
    assert (
        evaluate(spark, lambda name: labels.class_id(name, FIBROSIS_STUDY), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("flags", "disease"),
    [
        ((0, 0, 1, 0, 0, 0, 0), "MASH"),
        ((-1, 2, 0, 0, 0, 0, 0), "Cardiac_Fibrosis"),
        ((0, 0, 1, 1, 0, 0, -1), "MASH"),
        ((2, 0, 0, 0, 0, 0, 0), None),
        ((0, 0, 0, 0, 0, 0, 0), None),
        ((2**31 - 1, 2**31 - 1, 3, 0, 0, 0, 0), None),
    ],
)
def test_single_disease_returns_argmax_when_flags_sum_to_one(spark, flags, disease):
    df = spark.range(1).select(
        *(F.lit(value).alias(flag) for flag, value in zip(FIBROSIS_STUDY.flags, flags))
    )
    assert df.select(labels.single_disease(FIBROSIS_STUDY)).first()[0] == disease


@pytest.mark.parametrize("n_codes", [0, 1, 63, 64, 130])
def test_packed_codes_unpack_to_indices_of_columns_equal_to_one(spark, n_codes):
    codes = CodeColumns(f"a{index:03d}" for index in range(n_codes))
    choose = random.Random(n_codes).choice
    rows = [
        [1] * n_codes,
        [0] * n_codes,
        *([choose([0, 0, 1, 2, None]) for _ in range(n_codes)] for _ in range(20)),
    ]
    schema = ", ".join(["row_no int", *(f"{name} tinyint" for name in codes.columns)])
    packed = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], schema
    ).select("row_no", codes.packed())
    actual = (
        packed.orderBy("row_no")
        .select(code_ids("code_bits"), code_count("code_bits"))
        .collect()
    )
    expected = [
        [index for index, value in enumerate(row) if value == 1] for row in rows
    ]
    assert [tuple(row) for row in actual] == [(ids, len(ids)) for ids in expected]
    merged = packed.agg(code_ids(codes.merged(F.col("row_no").isin(2, 3)))).first()[0]
    assert merged == sorted({*expected[2], *expected[3]})


def test_array_literals_round_trip_through_sql(spark):
    texts = ["it's", "back\\slash", "${env:HOME}", "a\nb", "é", "", None]
    numbers = [0.1, -1e-300, 1e22, 5e-324, 0.0]
    assert tuple(
        spark.range(1).select(string_array(texts), number_array(numbers)).first()
    ) == (texts, numbers)


def test_leakage_detection_requires_full_target_code_match():
    layout = VisitLayout(
        [
            "eid",
            "event_dt",
            "batch_no",
            "N18",
            "N180",
            "I421",
            "i420",
            "site",
            "6142.0.0",
            "f_31_0_0",
        ]
    )
    assert layout.leaking.codes == ["I420", "N18"]
    assert layout.kept.codes == ["I421", "N180"]
    assert layout.static == ["6142.0.0", "f_31_0_0"]
    assert layout.features == ["N180", "I421", "site", "6142.0.0", "f_31_0_0"]


def test_selects_first_column_per_field():
    assert first_column_per_field(["id", "48.1.0", "48.0.0", "f.31.0.0"]) == [
        "48.1.0",
        "f.31.0.0",
    ]


def test_default_study_has_seven_diseases_and_39_codes():
    assert (len(FIBROSIS_STUDY.diseases), len(FIBROSIS_STUDY.target_codes)) == (7, 39)


def test_study_spec_parses_json():
    spec = StudySpec.from_json(
        '{"diseases": {"Gout": ["M10.0"], "Asthma": ["j45"]}, "extra_date_forms": ["compact"]}'
    )
    assert spec == StudySpec(
        (Disease("Gout", ("M100",)), Disease("Asthma", ("J45",))), ("compact",)
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"diseases": {}}',
        '{"diseases": {"a/b": []}}',
        '{"diseases": {"Gout": [], "gout": []}}',
        '{"diseases": {"Gout": []}, "extra_date_forms": ["roman"]}',
    ],
)
def test_invalid_study_spec_raises_value_error(text):
    with pytest.raises(ValueError):
        StudySpec.from_json(text)
