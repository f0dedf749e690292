"""Tests for column expressions, compared against plain Python reference results."""

import calendar
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recurra.functions import dates, numbers, text
from tests.helpers import collect_rows, session_settings


def evaluate(spark, expression, **columns) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def test_normalize_label_matches_python_strip_and_title(spark):
    rng = random.Random(0)
    labels = [
        "".join(rng.choices("aZéÉñЖж3-'& \t\n\u00a0\u2003中😀𐐀𐐨", k=rng.randrange(12)))
        for _ in range(2000)
    ]

    assert evaluate(spark, text.normalize_label("label"), label=labels) == [
        label.strip().title() for label in labels
    ]


def test_normalize_label_converts_nan_to_null_only_on_full_match(spark):
    labels = ["NAN", " nan\t", "nancy", "", None]

    assert evaluate(spark, text.normalize_label("label"), label=labels) == [
        None,
        None,
        "Nancy",
        "",
        None,
    ]


def test_parse_amount_keeps_only_digits_and_decimal_points(spark):
    valid_amounts = {
        "$1,234.5": "1234.50",
        "-5": "5.00",
        ".5": "0.50",
        "USD 0.005": "0.01",
    }
    valid_amounts["9999999999.994"] = "9999999999.99"
    invalid_amounts = ["tbd", "", ".", "49.0.0", "9999999999.995", "9" * 60, None]

    parsed = evaluate(
        spark, text.parse_amount("due"), due=[*valid_amounts, *invalid_amounts]
    )

    assert parsed == [
        *map(Decimal, valid_amounts.values()),
        *[None] * len(invalid_amounts),
    ]


@pytest.mark.parametrize("places", [1, 2])
def test_rounded_ratio_rounds_half_up_without_double_rounding(spark, places):
    pairs = [(n, d) for n in range(-45, 46) for d in (1, 3, 4, 8, 20, 40, 200)]
    pairs += [(10**14 // 4 - 1, 10**14), (10**14 // 8 - 1, 10**14)]
    with localcontext(prec=50):
        expected = [
            (Decimal(n) / d).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
            for n, d in pairs
        ]
    numerators, denominators = zip(*pairs)

    assert (
        evaluate(
            spark, numbers.rounded_ratio("n", "d", places), n=numerators, d=denominators
        )
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_returns_null(spark, ansi):
    one, zero = F.lit(1), F.col("id")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        quotients = [
            divide(one, zero)
            for divide in (numbers.ratio, numbers.percent, numbers.rounded_percent)
        ]
        assert collect_rows(spark.range(1), *quotients) == [(None, None, None)]


def test_equal_amounts_are_exactly_100_percent(spark):
    amounts = [Decimal(cents) / 100 for cents in range(1, 3000, 7)]

    assert set(
        evaluate(spark, numbers.percent("amount", "amount"), amount=amounts)
    ) == {100.0}


def test_add_months_stepwise_matches_adding_one_month_at_a_time(spark):
    starts, steps, expected = [], [], []
    for base_date in (date(2022, 12, 1), date(2098, 12, 1)):
        for start in (base_date + timedelta(offset) for offset in range(800)):
            day = start
            for step in range(30 if start.day >= 28 else 0):
                starts.append(start)
                steps.append(step)
                expected.append(day)
                next_month = dates.first_of_month(day, 1)
                day = next_month.replace(
                    day=min(
                        day.day,
                        calendar.monthrange(next_month.year, next_month.month)[1],
                    )
                )

    shifted_date = dates.add_months_stepwise("start", F.col("step").cast("int"))

    assert evaluate(spark, shifted_date, start=starts, step=steps) == expected


def test_month_number_converts_to_month_and_quarter_labels(spark):
    month = dates.month_number("day")
    labels = F.array(dates.month_label(month), dates.quarter_label(month))

    actual = evaluate(
        spark, labels, day=[date(1999, 12, 31), date(2000, 1, 1), date(2025, 6, 30)]
    )

    assert actual == [
        ["1999-12", "1999-Q4"],
        ["2000-01", "2000-Q1"],
        ["2025-06", "2025-Q2"],
    ]


def test_parse_iso_date_returns_null_for_invalid_or_malformed_dates(spark):
    malformed = [
        "2025-02-29",
        "2025-1-05",
        "2025-01-05 ",
        "2025-01-05\n",
        "2025-01",
        "0000-01-01",
        "05/01/2025",
    ]

    parsed = evaluate(
        spark, dates.parse_iso_date("day"), day=["2024-02-29", *malformed]
    )

    assert parsed == [date(2024, 2, 29), *[None] * len(malformed)]
