from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from bazaarlens.functions import aggregates, money, parsing, times
from bazaarlens.functions.delivery import delivery_speed
from bazaarlens.functions.text import fill_blank
from tests.support import rows, session_settings


def evaluate(spark, expression, values, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_requires_exact_format_and_valid_values(spark, ansi):
    invalid = [
        None,
        "",
        "2023",
        "2023-03-12",
        "2023-02-30 10:00:00",
        "2023-03-12 24:00:00",
        "2023-03-12 23:59:60",
        "2023-3-12 02:30:00",
        "2023-03-12T02:30:00",
        " 2023-03-12 02:30:00",
        "2023-03-12 02:30:00\n",
        "2023-03-12 02:30:00.5",
        "0000-00-00 00:00:00",
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark, parsing.parse_timestamp("x"), ["2024-02-29 02:30:00", *invalid]
        )
    assert parsed == [datetime(2024, 2, 29, 2, 30)] + [None] * len(invalid)


def test_parse_score_accepts_only_plain_decimals(spark):
    scores = {"4.0": 4.0, " 3 ": 3.0, "+12": 12.0, "-0.5": -0.5}
    scores |= dict.fromkeys(["4,5", "NaN", "1e1", "4.", ".5", "4d", "\t4", "", None])
    assert evaluate(spark, parsing.parse_score("x"), scores) == list(scores.values())


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "int",
            {
                "007": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                " 1": None,
            },
        ),
        ("bigint", {"2147483648": 2**31, "9223372036854775808": None}),
        (
            "double",
            {
                " 1.5e2 ": 150.0,
                ".5": 0.5,
                "Infinity": None,
                "1.234,5": None,
                "0x1": None,
            },
        ),
    ],
)
def test_malformed_or_out_of_range_numbers_parse_as_null(spark, kind, expected):
    assert evaluate(spark, parsing.parse_as("x", kind), expected) == list(
        expected.values()
    )


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="cannot parse text as boolean"):
        parsing.parse_as("x", "boolean")


def test_sums_are_exact_in_cents(spark):
    assert evaluate(spark, money.sum_amount("x"), [0.1] * 1000 + [None], "double") == [
        100.0
    ]
    assert evaluate(spark, money.sum_amount("x"), [None], "double") == [None]


def test_to_cents_returns_null_for_overflow_and_non_finite_amounts(spark):
    amounts = [1e300, float("inf"), float("nan"), -0.29]
    assert evaluate(spark, money.to_cents("x"), amounts, "double") == [
        None,
        None,
        None,
        -29,
    ]


def test_percentages_round_half_away_from_zero(spark):
    pairs = [
        (part, total) for total in (7, 800, 20_000, -160) for part in range(-250, 250)
    ]
    df = spark.createDataFrame([*pairs, (1, 0)], "part bigint, whole bigint")
    expected = [
        (float((Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)),)
        for part, total in pairs
    ]
    assert rows(df.select(aggregates.percentage("part", "whole"))) == [
        *expected,
        (None,),
    ]


def test_decimal_mean_is_exact(spark):
    scores = [4.1, 4.3, 3.6] * 7
    assert evaluate(spark, aggregates.decimal_mean("x"), scores, "double") == [4.0]
    assert evaluate(spark, aggregates.decimal_mean("x"), [3.99999999], "double")[0] < 4


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = lit("2023-03-12 02:30:00.9").cast("timestamp_ntz")
    end = lit("2023-03-13 00:00:00.9").cast("timestamp_ntz")
    result_df = spark.range(1).select(
        times.format_timestamp(start),
        times.hour_start(start),
        times.seconds_between(start, end),
        times.calendar_days(start, end),
        times.to_utc_timestamp_ntz(lit("2023-03-12 02:30:00Z").cast("timestamp")),
    )
    assert rows(result_df) == [
        (
            "2023-03-12 02:30:00",
            datetime(2023, 3, 12, 2),
            77_400,
            1,
            datetime(2023, 3, 12, 2, 30),
        )
    ]


def test_only_spaces_count_as_blank(spark):
    values = [None, "", "  ", " SP ", "\t", "\u00a0"]
    assert evaluate(spark, fill_blank("x"), values) == ["Unknown"] * 3 + values[3:]


def test_delivery_speed_boundaries(spark):
    speeds = {
        -1: "Fast",
        5: "Fast",
        6: "Normal",
        10: "Normal",
        11: "Slow",
        None: "Unknown",
    }
    assert evaluate(spark, delivery_speed("x"), speeds, "int") == list(speeds.values())
