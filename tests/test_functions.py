"""Boundary-value tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.support import collect_rows
from wardspan import StudyConfig
from wardspan.functions import clinical, numbers, times
from wardspan.operators.frames import small_frame

CASES = [
    (
        clinical.glucose_category,
        "double",
        {
            69.9: "Hypoglycemic",
            70: "Normal",
            180: "Normal",
            180.1: "Hyperglycemic",
            None: None,
        },
    ),
    (
        clinical.glucose_qc_flag,
        "double",
        {
            29.9: "Low implausible",
            30: "Valid",
            1000: "Valid",
            1000.1: "High implausible",
        },
    ),
    (clinical.glucose_qc_flag, "double", {None: "Missing"}),
    (
        clinical.insulin_band,
        "int",
        {
            0: "0",
            2: "1-2",
            3: "3-5",
            5: "3-5",
            6: "6-10",
            10: "6-10",
            11: ">10",
            None: None,
        },
    ),
    (clinical.insulin_bin, "int", {0: "0", 7: "1"}),
    (clinical.comorbidity_group, "int", {0: "0", 3: "3", 4: "4+", 12: "4+"}),
    (clinical.sex_label, "long", {8507: "Male", 8532: "Female", 0: None, None: None}),
    (clinical.age, "int", {2007: 18, None: None, -(2**31): None}),
    (
        clinical.parse_chain_number,
        "string",
        {"-5-1-12": 12, "5-1-": None, "12": None, None: None},
    ),
    (
        clinical.study_site,
        "string",
        {
            " +013 ": 13,
            "0" * 30 + "3": 3,
            "14": None,
            "3b": None,
            "\t3": None,
            "٣": None,
        },
    ),
    (
        times.minute_bucket,
        "timestamp_ntz",
        {
            datetime(2024, 3, 10, 2, 30, 59, 999999): datetime(2024, 3, 10, 2, 30),
            datetime(1969, 12, 31, 23, 59, 1): datetime(1969, 12, 31, 23, 59),
        },
    ),
]


@pytest.mark.parametrize(
    "function, kind, expected", CASES, ids=[c[0].__name__ for c in CASES]
)
def test_single_column_function_returns_expected_values(
    spark, function, kind, expected
):
    input_df = small_frame(spark, [(value,) for value in expected], f"value {kind}")
    assert (
        dict(collect_rows(input_df.select("value", function(col("value"))))) == expected
    )


def test_percent_rounds_half_to_even(spark):
    fractions_df = small_frame(
        spark, [(1, 16), (3, 16), (3, 2000), (5, 2000), (0, 0)], "a long, b long"
    )
    actual = collect_rows(fractions_df.select(numbers.percent(col("a"), col("b"))))
    assert actual == [(6.2,), (18.8,), (0.2,), (0.2,), (None,)]


def test_elapsed_time_ignores_dst_and_preserves_microseconds(spark):
    interval = datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 30, 0, 1)
    intervals_df = small_frame(spark, [interval], "a timestamp_ntz, b timestamp_ntz")
    assert (
        intervals_df.select(times.elapsed("a", "b")).first()[0] == 3_600_000_001 / 3.6e9
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"chain_mode": "lag"},
        {"early_death": "drop"},
        {"site_range": (5, 1)},
        {"quantiles": (2,)},
    ],
)
def test_study_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        StudyConfig(**settings)
