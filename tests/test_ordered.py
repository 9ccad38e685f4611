"""Tests comparing order-dependent operators with brute force, with and without hot key splitting."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import coalesce, col, lit

from pitlens.functions.time import MINUTE, to_micros
from pitlens.operators.ordered import (
    with_running_aggregates,
    with_running_segments,
    aggregate_over_intervals,
)
from pitlens.operators.trailing import compute_trailing_stats
from tests.support.compare import assert_same_rows, collect_records

_RNG = random.Random(3)
ROWS = [
    {
        "id": row_id,
        "key": _RNG.choice(["hot", f"cold{_RNG.randrange(12)}"]),
        "event_us": to_micros(MINUTE) * _RNG.randrange(-50, 130)
        + _RNG.choice([0, 0, 1, -1]),
        "value": _RNG.choice([None, -3, 0, 1, 7, 20]),
    }
    for row_id in range(500)
]
ORDER_COLUMNS = ["event_us", "id"]


@pytest.fixture(params=["whole", "sliced"])
def rows(request, spark):
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")
    return spark.createDataFrame(
        ROWS + ROWS[:60], "id int, key string, event_us long, value int"
    )


def get_preceding_values(row: dict) -> list[int]:
    sorted_rows = sorted(
        (r for r in ROWS if r["key"] == row["key"]), key=lambda r: r["event_us"]
    )
    return [
        r["value"]
        for r in sorted_rows[: sorted_rows.index(row)]
        if r["value"] is not None
    ]


def get_non_null_rows_in_range(key: str, first_us: int, last_us: int) -> list[dict]:
    rows_in_range = (
        r for r in ROWS if r["key"] == key and first_us <= r["event_us"] <= last_us
    )
    return [row for row in rows_in_range if row["value"] is not None]


def test_running_aggregates(rows):
    value = col("value")
    aggregates = {
        "totals": {"total": value},
        "previous": {"last": value},
        "peaks": {"top": value},
    }
    actual_df = with_running_aggregates(rows, ["key"], ORDER_COLUMNS, **aggregates)
    expected = []
    for row in ROWS:
        preceding = get_preceding_values(row)
        total = sum(preceding) + (row["value"] or 0)
        last_value = preceding[-1] if preceding else None
        expected.append(
            row
            | {"total": total, "last": last_value, "top": max(preceding, default=None)}
        )
    assert_same_rows(collect_records(actual_df), expected)


def test_running_segments(rows):
    value = col("value")
    actual_df = with_running_segments(
        rows,
        ["key"],
        ORDER_COLUMNS,
        starts=value == 20,
        value=coalesce(value, lit(0)),
        remember=value,
    )
    expected = []
    for row in ROWS:
        preceding = get_preceding_values(row)
        segment = 0
        total = 0
        for number in [*preceding, row["value"] or 0]:
            segment, total = (
                (segment + 1, number) if number == 20 else (segment, total + number)
            )
        last_value = preceding[-1] if preceding else None
        expected.append(
            row | {"segment": segment, "segment_total": total, "remembered": last_value}
        )
    assert_same_rows(collect_records(actual_df), expected)


def test_trailing_stats(rows):
    lookback = timedelta(minutes=30)
    expected = []
    for row in ROWS:
        window_rows = get_non_null_rows_in_range(
            row["key"], row["event_us"] - to_micros(lookback), row["event_us"] - 1
        )
        window_values = [r["value"] for r in window_rows]
        stats = {
            "past_count": len(window_rows),
            "past_min": min(window_values, default=None),
            "past_max": max(window_values, default=None),
            "past_mean": statistics.fmean(window_values) if window_rows else None,
            "past_stddev": statistics.pstdev(window_values) if window_rows else None,
            "past_last_us": max((r["event_us"] for r in window_rows), default=None),
        }
        expected.append(row | stats)
    assert_same_rows(
        collect_records(compute_trailing_stats(rows, ["key"], "value", lookback)),
        expected,
    )


def test_aggregate_over_intervals(rows):
    end_expr = f"event_us + id % 40 * {to_micros(MINUTE)}L AS last_us"
    intervals_df = rows.selectExpr(
        "id AS span", "key", "event_us AS first_us", end_expr
    )
    expected = []
    for interval in collect_records(intervals_df.distinct()):
        matches = get_non_null_rows_in_range(
            interval["key"], interval["first_us"], interval["last_us"]
        )
        last_match_us = max((row["event_us"] for row in matches), default=None)
        total = sum(row["value"] for row in matches)
        expected.append(
            interval
            | {"matches": len(matches), "value": total, "last_match_us": last_match_us}
        )
    assert_same_rows(
        collect_records(
            aggregate_over_intervals(intervals_df, rows.dropna(), ["key"], ["value"])
        ),
        expected,
    )
