"""Relational helpers shared by most jobs."""

from collections.abc import Mapping
from functools import reduce
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, unix_micros, when

from pitlens.functions.time import (
    MINUTE,
    TimeRange,
    from_epoch_micros,
    time_bucket_index,
)

_MAX_LISTED_MINUTES = 10_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``agg`` and ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(df: DataFrame, prefix: str = "spare") -> str:
    """Return a column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def sql_columns(*expressions: str) -> list[Column]:
    """Parse SQL expressions into columns, for methods with no ``selectExpr`` equivalent."""
    return [expr(expression) for expression in expressions]


def filter_by_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events of the given types."""
    return events.where(col("event_type").isin(*event_types))


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and the given columns, dropping redelivered duplicates.

    Duplicates are identical, so DISTINCT removes them. It runs as a hash aggregate that deduplicates
    before the shuffle, whereas ``dropDuplicates`` on the ID would require a sort.
    """
    return events.select("event_id", *columns).distinct()


def latest_event(*columns: Column | str, where: Column | None = None) -> Column:
    """Aggregate a group to a struct of its latest event's timestamp, ID and given columns."""
    event = struct("event_us", "event_id", *columns)
    return F.max(event if where is None else when(where, event))


def get_time_range(df: DataFrame, timestamp: Column | str) -> TimeRange | None:
    """Return the range from the earliest to the latest timestamp, or None if ``df`` is empty."""
    min_us, max_us = df.agg(
        unix_micros(F.min(timestamp)), unix_micros(F.max(timestamp))
    ).first()
    return (
        None
        if min_us is None
        else TimeRange(from_epoch_micros(min_us), from_epoch_micros(max_us))
    )


def get_covering_time_ranges(
    df: DataFrame, timestamp: Column | str, at_most: int = 16
) -> list[TimeRange]:
    """Return time ranges that cover all timestamps, split at the largest gaps."""
    timestamp_us = unix_micros(timestamp)
    by_minute = (
        df.groupBy(time_bucket_index(timestamp_us, MINUTE))
        .agg(F.min(timestamp_us), F.max(timestamp_us))
        .dropna()
    )
    minutes = by_minute.orderBy(by_minute[0]).take(_MAX_LISTED_MINUTES + 1)
    if len(minutes) > _MAX_LISTED_MINUTES:
        return [get_time_range(df, timestamp)]
    if not minutes:
        return []
    _, starts, ends = zip(*minutes)
    indices_by_gap = sorted(
        range(1, len(minutes)), key=lambda i: ends[i - 1] - starts[i]
    )
    boundaries = [0, *sorted(indices_by_gap[: at_most - 1]), len(minutes)]
    return [
        TimeRange(from_epoch_micros(starts[a]), from_epoch_micros(ends[b - 1]))
        for a, b in pairwise(boundaries)
    ]
