import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import array, col, timestamp_micros
from pitlens.functions.money import round_to_cents, divide_and_round
from pitlens.functions.stats import correlation
from pitlens.functions.text import format_one_decimal, format_no_decimals, is_json
from pitlens.functions.time import DAY, to_micros, utc_date


def evaluate(spark, schema: str, rows: list, expression) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_number_formatting_uses_exact_binary_value(spark):
    rng = random.Random(1)
    magnitudes = [n / 20 for n in range(400)] + [
        rng.random() * 10**exponent for exponent in range(-5, 37)
    ]
    numbers = [
        sign * magnitude
        for magnitude in [*magnitudes, 9.96, 2.0**60, 5e-324]
        for sign in (1, -1)
    ]
    formatted = array(format_no_decimals(col("x")), format_one_decimal(col("x")))
    expected = [[f"{number:.0f}", f"{number:.1f}"] for number in numbers]
    assert evaluate(spark, "x double", [*numbers, None], formatted) == [
        *expected,
        [None, None],
    ]


def test_round_to_cents_rounds_shortest_decimal_repr_half_up(spark):
    amounts = [1.005, 2.675, -0.005, 0.0049999, 1e30]
    expected = [Decimal("1.01"), Decimal("2.68"), Decimal("-0.01"), 0, None]
    assert evaluate(spark, "x double", amounts, round_to_cents("x")) == expected


def test_divide_and_round_rounds_ties_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-9, 10)
        for denominator in (1, 3, 8, 200)
    ]
    pairs.append((10**15 - 1, 2 * 10**17))
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    ratio = divide_and_round(col("a"), col("b"), 3, 2)
    assert evaluate(spark, "a long, b long", [*pairs, (1, 0)], ratio) == [
        *expected,
        None,
    ]


def test_correlation_is_null_for_constant_column(spark):
    rows = [(25.1, float(count)) for count in range(25)]
    assert evaluate(spark, "x double, y double", rows, correlation("x", "y")) == [None]


def test_is_json_requires_exactly_one_valid_value(spark):
    valid = ["{}", "null", " 1.5e3 ", '"a"', '{"a": [1, {}], "a": 2}', json.dumps("😀")]
    invalid = [
        "",
        "1 2",
        "1,2",
        "{} x",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        '"\t"',
        '"\\x"',
        '{"a": 1',
    ]
    invalid += ['1, "b": 2', '1, "end": true}', '1], "end": true}']
    expected = [True] * len(valid) + [False] * len(invalid)
    assert evaluate(spark, "x string", valid + invalid, is_json(col("x"))) == expected


def test_utc_date_ignores_session_time_zone(spark):
    epoch_micros = [-1, to_micros(DAY) - 1, to_micros(DAY)]
    expected = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2)]
    assert (
        evaluate(spark, "x long", epoch_micros, utc_date(timestamp_micros("x")))
        == expected
    )
