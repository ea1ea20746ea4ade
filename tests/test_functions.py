"""Tests for column expressions, with Decimal as the arithmetic reference. Names and malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    cents_to_amount,
    average_amount,
    margin_cents,
    percent,
)
from tallyhouse.functions.parsing import read_integer, read_json, read_number, read_time
from tallyhouse.functions.text import title_case, normalise_upper
from tallyhouse.functions.times import Calendar
from tests.shop import create_df


def assert_maps(spark, column_fn, expected: dict) -> None:
    input_df = create_df(spark, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", column_fn(F.col("text"))).collect()) == expected


def round_to_two_places(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("cost_percent", [40, 25])
def test_margins_round_half_away_from_zero(spark, cost_percent):
    randrange = random.Random(1).randrange
    orders = [
        (randrange(1, 10**5) / 100, randrange(1, 50), randrange(10**5) / 100)
        for _ in range(500)
    ] + [(0.01, 2**31 - 1, 999.99)]
    margin = cents_to_amount(margin_cents("revenue", "quantity", "price", cost_percent))
    df = create_df(spark, orders, "revenue double, quantity int, price double").select(
        "*", margin
    )
    for revenue, quantity, price, actual in df.collect():
        assert actual == round_to_two_places(
            Decimal(str(revenue)) - Decimal(str(price)) * quantity * cost_percent / 100
        )


def test_ratios_match_exact_decimal_rounding(spark):
    pairs = [
        (201, 2),
        (-201, 2),
        (1, 20_000),
        (-1, 20_000),
        (1, -20_000),
        (2, 3),
        (0, 5),
        (10**17 + 1, 3 * 10**12),
    ]
    df = create_df(spark, [*pairs, (5, 0), (None, 5)], "part bigint, whole bigint")
    actual = df.select(
        average_amount("part", "whole"), percent("part", "whole")
    ).collect()
    expected = [
        (
            round_to_two_places(Decimal(a) / b / 100),
            round_to_two_places(Decimal(a) / b * 100),
        )
        for a, b in pairs
    ]
    assert actual == [*expected, (None, None), (None, None)]


def test_title_case_capitalises_after_separators_but_not_apostrophes(spark):
    names = {
        " at-risk ": "At-Risk",
        "VIP": "Vip",
        "O'ZU": "O'zu",
        "éric\télan": "Éric\tÉlan",
        "a--b.": "A--B.",
    }
    assert_maps(
        spark,
        lambda _: F.expr(title_case("text")),
        {**names, "a\xa0b": "A\xa0b", "": "", None: None},
    )


def test_normalise_upper_trims_only_spaces(spark):
    codes = {"  shipped ": "SHIPPED", "shipped\t": "SHIPPED\t", " ": "", None: None}
    assert_maps(spark, lambda _: F.expr(normalise_upper("text")), codes)


def test_numbers_are_parsed_strictly(spark):
    assert_maps(
        spark,
        read_integer,
        {"+7": 7, "-007": -7, **dict.fromkeys(["2147483648", "1.0", " 1", "1\n", "٣"])},
    )
    assert_maps(
        spark,
        read_number,
        {
            "1e2": 100.0,
            "-.5": -0.5,
            **dict.fromkeys(["NaN", "1e999", "12d", "1,5", "."]),
        },
    )


def test_timestamps_are_parsed_strictly_and_converted_to_utc(spark):
    valid_cases = {
        "2025-01-05": datetime(2025, 1, 5),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2025-01-01T01:00:00+05:30": datetime(2024, 12, 31, 19, 30),
        "2025-01-31 23:30:00.000001-00:45": datetime(2025, 2, 1, 0, 15, 0, 1),
    }
    invalid_inputs = [
        "2025-02-30",
        "2025-02-30T00:00:00+01:00",
        "2025-01-05T24:00:00",
        "2025-01-05+01:00",
        "2025",
        "now",
    ]
    assert_maps(spark, read_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_read_json_requires_one_complete_value(spark):
    malformed = [
        '{"a": "x"',
        '{"a": "x"} junk',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"},{"a": "y"}',
        "{'a': 'x'}",
        "7",
        "",
    ]
    expected = {' {"a": "x"} ': "x", **dict.fromkeys(malformed)}
    assert_maps(spark, lambda text: read_json(text, "struct<a: string>")["a"], expected)


@pytest.mark.parametrize(
    "kind", ["struct<a: string>", "map<string, variant>", "array<struct<a: string>>"]
)
def test_read_json_rejects_unmatched_closing_bracket(spark, kind):
    value = '[{"a": "x"}]' if kind.startswith("array") else '{"a": "x"}'
    malformed = [
        f"{value},{value}]",
        f"{value},null] junk",
        f"{value},[]]",
        f"{value}]",
    ]
    assert_maps(
        spark,
        lambda text: read_json(text, kind).isNotNull(),
        {value: True} | dict.fromkeys(malformed, False),
    )


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="before it begins"):
        Calendar(date(2024, 1, 2), date(2024, 1, 1))
