"""Sliding window aggregation for the detectors.

Grouping directly by overlapping windows processes each row six times. Batch jobs therefore
pre-aggregate rows into non-overlapping panes and replicate only the panes into their windows.
Streaming jobs cannot do this: a late row whose pane has closed must still update its open windows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros, window

from pitlens.functions.stats import pooling_correction_sql, pearson_sql
from pitlens.functions.time import (
    event_time,
    format_interval,
    to_micros,
    time_bucket_index,
)
from pitlens.operators.relational import sql_columns

PANE = timedelta(minutes=5)
WINDOW = timedelta(minutes=30)
PANES_PER_WINDOW = WINDOW // PANE


def group_by_pane(df: DataFrame, *keys: str) -> GroupedData:
    """Group events by key and ``pane``, preserving a stream's watermarked ``event_time``."""
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", event_time())
    return df.groupBy(*keys, window("event_time", format_interval(PANE)).alias("pane"))


def group_by_window(df: DataFrame, *keys: str) -> GroupedData:
    """Group pane aggregates or streaming events by key and sliding ``window``."""
    if "window" in df.columns:
        return df.groupBy(*keys, "window")
    time_col = "pane" if "pane" in df.columns else "event_time"
    return df.groupBy(
        *keys, window(time_col, format_interval(WINDOW), format_interval(PANE))
    )


def pane_index(epoch_us: Column) -> Column:
    """Return the index of the pane containing the timestamp."""
    return time_bucket_index(epoch_us, PANE)


def pane_end(index: Column) -> Column:
    """Return a pane's end time, which is also the end of the window whose last pane it is."""
    return timestamp_micros((index + 1) * to_micros(PANE))


def sliding_correlation(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Compute ``size``, ``min_x``, ``max_x``, ``mean_x`` and ``correlation`` per key and window.

    The correlation is null where ``x`` or ``y`` is constant. ``df`` may be a watermarked stream.
    """
    moments = sql_columns(
        "count(*) AS size",
        f"min({x}) AS min_x",
        f"max({x}) AS max_x",
        f"min({y}) AS min_y",
        f"max({y}) AS max_y",
        f"avg({x}) AS mean_x",
        f"avg({y}) AS mean_y",
        f"count(*) * var_pop({x}) AS sxx",
        f"count(*) * var_pop({y}) AS syy",
        f"count(*) * covar_pop({x}, {y}) AS sxy",
    )
    if df.isStreaming:
        windows = group_by_window(df, *keys).agg(*moments)
    else:
        windows = _merge_pane_moments(group_by_pane(df, *keys).agg(*moments), keys)
    correlation_sql = pearson_sql("sxy", "sxx", "syy")
    return windows.selectExpr(
        *keys,
        "window.start AS window_start",
        "window.end AS window_end",
        "size",
        "min_x",
        "max_x",
        "mean_x",
        f"if(min_x < max_x AND min_y < max_y, {correlation_sql}, NULL) AS correlation",
    )


def _merge_pane_moments(panes: DataFrame, keys: list[str]) -> DataFrame:
    """Merge per-pane moments into per-window moments.

    Pooling centered sums requires each pane's size and means, so the panes are pivoted into
    columns. This keeps the aggregate fixed-width, and the extra columns are pruned from plans
    that do not use the correlation.
    """
    slot = pmod(pane_index(unix_micros("pane.start")), lit(PANES_PER_WINDOW))
    slots = range(PANES_PER_WINDOW)
    pivot_cols = ("size", "mean_x", "mean_y")
    aggregates = sql_columns(
        *(f"sum({name}) AS {name}" for name in ("size", "sxx", "syy", "sxy")),
        *(f"min({name}) AS {name}" for name in ("min_x", "min_y")),
        *(f"max({name}) AS {name}" for name in ("max_x", "max_y")),
        *(f"sum(size * {name}) / sum(size) AS {name}" for name in ("mean_x", "mean_y")),
        *(
            f"max(if(slot = {i}, {name}, NULL)) AS {name}_{i}"
            for name in pivot_cols
            for i in slots
        ),
    )
    sizes = [f"size_{i}" for i in slots]
    dx, dy = (
        [f"({mean}_{i} - {mean})" for i in slots] for mean in ("mean_x", "mean_y")
    )
    windows = group_by_window(panes.withColumn("slot", slot), *keys).agg(*aggregates)
    return windows.selectExpr(
        "* EXCEPT (sxx, syy, sxy)",
        f"sxx + {pooling_correction_sql(sizes, dx, dx)} AS sxx",
        f"syy + {pooling_correction_sql(sizes, dy, dy)} AS syy",
        f"sxy + {pooling_correction_sql(sizes, dx, dy)} AS sxy",
    )
