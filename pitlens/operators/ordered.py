"""Ordered window operations for skewed keys that could overload a single task.

A window partitioned by gaming table or player sends all rows of a hot key to one task. These
operators split hot keys into consecutive slices. Each slice is reduced to one summary row, a second
window runs over the summaries, and its result is joined back as the slice's initial state.
Without hot keys there is only one shuffle. In both cases the result matches a regular window.

Identical input rows are deduplicated, so redelivered events need no separate shuffle beforehand.
Keys must not be null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from pitlens.operators.relational import alias_columns, union_all
from pitlens.operators.skew import HotKeys

_SLICE_COLUMN = "_slice"
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class _PartitionedRows:
    """Deduplicated ``rows``, their partition columns (``cell``) and hot-key subset (``hot_rows``)."""

    rows: DataFrame
    cell: list[str]
    hot_rows: DataFrame | None


def _partition_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _PartitionedRows:
    if not (hot_keys := HotKeys(df, keys)):
        return _PartitionedRows(df.repartition(*keys).distinct(), list(keys), None)
    # Deduplicate first: a key may be hot because of duplicates, which slicing cannot separate.
    slice_index = when(
        hot_keys.is_hot(), hot_keys.cuts([*keys, *order_by]).passed()
    ).otherwise(0)
    sliced = df.distinct().withColumn(_SLICE_COLUMN, slice_index)
    return _PartitionedRows(
        sliced, [*keys, _SLICE_COLUMN], sliced.where(hot_keys.is_hot())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    peaks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the ordered rows of each key.

    Args:
        order_by: ascending sort columns, with nulls first.
        totals: cumulative sums of exact numeric values, including the current row.
        previous: the last non-null value before the current row.
        peaks: the maximum value before the current row.
    """
    partitioned = _partition_rows(df, keys, order_by)
    window = Window.partitionBy(*partitioned.cell).orderBy(*order_by)
    cumulative = window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
    preceding = window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )

    local_exprs = {}
    summary_exprs = {}
    prefix_exprs = {}
    combined_exprs = {}
    for name, value in (totals or {}).items():
        local_exprs[name] = coalesce(F.sum(value).over(cumulative), lit(0))
        summary_exprs[name] = F.sum(value)
        prefix_exprs[name] = F.sum(name).over(preceding_slices)
        combined_exprs[name] = local_exprs[name] + coalesce(name, lit(0))
    for name, value in (previous or {}).items():
        local_exprs[name] = last(value, ignorenulls=True).over(preceding)
        summary_exprs[name] = max_by(value, when(value.isNotNull(), struct(*order_by)))
        prefix_exprs[name] = last(name, ignorenulls=True).over(preceding_slices)
        combined_exprs[name] = coalesce(local_exprs[name], name)
    for name, value in (peaks or {}).items():
        local_exprs[name] = F.max(value).over(preceding)
        summary_exprs[name] = F.max(value)
        prefix_exprs[name] = F.max(name).over(preceding_slices)
        combined_exprs[name] = greatest(local_exprs[name], name)

    if partitioned.hot_rows is None:
        return partitioned.rows.withColumns(local_exprs)
    start_states = (
        partitioned.hot_rows.groupBy(*partitioned.cell)
        .agg(*alias_columns(summary_exprs))
        .withColumns(prefix_exprs)
    )
    return (
        partitioned.rows.join(start_states, partitioned.cell, "left")
        .withColumns(combined_exprs)
        .drop(_SLICE_COLUMN)
    )


def aggregate_over_intervals(
    intervals: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate facts by key over each interval from ``first_us`` to ``last_us`` inclusive.

    Adds ``matches``, ``last_match_us`` and the sum of each of ``sum_columns`` (exact numeric types)
    to ``intervals``. Facts are timestamped by ``event_us`` and must include columns that identify
    them uniquely, because identical rows are deduplicated.

    A range join would pair every interval of a hot key with every fact of that key. Instead, this
    computes cumulative sums and subtracts the sum just before each interval from the sum at its end.
    """
    bounds = expr(
        "array(struct(first_us - 1 AS at, -1 AS sign), struct(last_us AS at, 1 AS sign))"
    )
    merged = union_all(
        intervals.select("*", inline(bounds).alias("_at_us", "_sign")),
        facts.withColumnRenamed("event_us", "_at_us"),
    )
    is_fact = col("_sign").isNull()
    totals = {"matches": is_fact.cast("int")} | {
        name: col(name) for name in sum_columns
    }
    cumulative = with_running_aggregates(
        merged,
        keys,
        ["_at_us", "_sign"],
        totals={f"_{name}": value for name, value in totals.items()},
        peaks={"_latest_us": when(is_fact, col("_at_us"))},
    )
    differences = {name: F.sum(col("_sign") * col(f"_{name}")) for name in totals}
    last_match = when(F.max("_latest_us") >= col("first_us"), F.max("_latest_us"))
    bounds_by_interval = cumulative.where(~is_fact).groupBy(*intervals.columns)
    return bounds_by_interval.agg(
        *alias_columns(differences), last_match.alias("last_match_us")
    )


def with_running_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    starts: Column,
    value: Column,
    remember: Column,
) -> DataFrame:
    """Split each key's ordered rows into segments and compute a running total per segment.

    ``order_by`` is as in ``with_running_aggregates``. Three columns are added:

    * ``segment``: the running count of rows that satisfy ``starts``;
    * ``segment_total``: the running sum of the non-null integer ``value`` within the segment;
    * ``remembered``: the last non-null ``remember`` before the current row, across segments.
    """
    partitioned = _partition_rows(df, keys, order_by)
    window = Window.partitionBy(*partitioned.cell).orderBy(*order_by)
    local_segments = _compute_local_segments(
        partitioned.rows, window, starts, value, remember
    )
    if partitioned.hot_rows is None:
        return local_segments

    slice_ends = (
        _compute_local_segments(partitioned.hot_rows, window, starts, value, remember)
        .withColumn("_closes_slice", lead(lit(False), 1, True).over(window))
        .where("_closes_slice")
        .withColumn("remembered", coalesce(remember, "remembered"))
    )
    total_offset = coalesce(when(col("segment") == 0, col("_total")), lit(0))
    return local_segments.join(
        _compute_slice_start_states(slice_ends, keys), partitioned.cell, "left"
    ).select(
        *df.columns,
        (col("segment") + coalesce("_segments", lit(0))).alias("segment"),
        (col("segment_total") + total_offset).alias("segment_total"),
        coalesce("remembered", "_remembered").alias("remembered"),
    )


def _compute_local_segments(
    df: DataFrame, window: WindowSpec, starts: Column, value: Column, remember: Column
) -> DataFrame:
    """Compute the ``with_running_segments`` columns independently for each window partition."""
    cumulative = window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
    preceding = window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
    running_exprs = {
        "segment": count(when(starts, 1)).over(cumulative),
        "segment_total": F.sum(value).over(cumulative),
        "remembered": last(remember, ignorenulls=True).over(preceding),
    }
    # Subtract the total at the start of the segment to avoid a second sort by segment.
    running_total = col("segment_total")
    total_at_start = last(when(starts, running_total - value), ignorenulls=True).over(
        cumulative
    )
    segment_total = running_total - coalesce(total_at_start, lit(0))
    return df.withColumns(running_exprs).withColumn("segment_total", segment_total)


def _compute_slice_start_states(
    slice_ends: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each slice's initial state from the last rows of the preceding slices."""
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    segment_window = Window.partitionBy(*keys, "segment").orderBy(_SLICE_COLUMN)
    last_non_null = last("remembered", ignorenulls=True).over(
        slice_window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    return (
        slice_ends.withColumn("segment", F.sum("segment").over(slice_window))
        .withColumn("segment_total", F.sum("segment_total").over(segment_window))
        .select(
            *keys,
            _SLICE_COLUMN,
            lag("segment").over(slice_window).alias("_segments"),
            lag("segment_total").over(slice_window).alias("_total"),
            last_non_null.alias("_remembered"),
        )
    )
