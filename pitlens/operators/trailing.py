"""Per-row statistics over a trailing time window, computed in linear time with skew handling."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from pitlens.functions.stats import (
    pooling_correction_sql,
    pooled_mean_sql,
    sum_non_null_sql,
)
from pitlens.functions.time import to_micros, time_bucket_index
from pitlens.operators.relational import alias_columns
from pitlens.operators.skew import HotKeys

_SLICE = "_slice"
_UNBOUNDED_PRECEDING = Window.unboundedPreceding

# Maximum slices per span. Bounds the number of partial aggregates merged for any one slice.
_SLICES_PER_SPAN = 2_000

# Mergeable partial aggregates over one part of a trailing span.
_PARTIAL_STATS_SQL = {
    "count": "count({0})",
    "min": "min({0})",
    "max": "max({0})",
    "mean": "avg(double({0}))",
    "variance": "var_pop({0})",
    "last_us": "max(if({0} IS NULL, NULL, event_us))",
}


def compute_trailing_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, span: timedelta
) -> DataFrame:
    """For each row, aggregate its key's non-null values in the ``span`` before its ``event_us``.

    The span includes its start and excludes the row's own timestamp. Rows with a null
    ``value_col`` receive statistics but do not contribute to them. Adds ``past_count``,
    ``past_min``, ``past_max``, ``past_mean``, ``past_stddev`` (population) and ``past_last_us``.
    Identical rows are deduplicated, and keys must not be null.

    Spark recomputes a sliding frame for every row, which is quadratic. Instead, the span is split
    into the tail of an earlier time slice and the head of the row's own slice, both expanding
    frames. Hot keys use narrower slices, with partial aggregates for the full slices in between.
    """
    hot_keys = HotKeys(df, keys)
    sliced = (
        _slice_hot_keys(df, hot_keys, span)
        if hot_keys
        else _slice_by_span(df, keys, span)
    )

    # Emit each value in its own slice and again one span later, in the slice where it expires.
    needs_expiry_row = f"{value_col} IS NOT NULL AND NOT _is_instant"
    expires = expr(f"explode(if({needs_expiry_row}, array(false, true), array(false)))")
    target_slice = col(_SLICE) + when(col("_expires"), _SLICES_PER_SPAN).otherwise(0)
    slice_window = Window.partitionBy(*keys, _SLICE, "_salt")
    head_frame = slice_window.orderBy("_offset").rangeBetween(_UNBOUNDED_PRECEDING, -1)
    tail_frame = slice_window.orderBy(desc("_offset")).rangeBetween(
        _UNBOUNDED_PRECEDING, 0
    )
    parts = {"head": ("NOT _expires", head_frame), "tail": ("_expires", tail_frame)}
    edge_stats = {
        f"_{part}_{name}": stat.over(frame)
        for part, (condition, frame) in parts.items()
        for name, stat in _partial_stats(f"if({condition}, {value_col}, NULL)").items()
    }
    exploded = sliced.withColumn("_expires", expires).withColumn(_SLICE, target_slice)
    with_edge_stats = exploded.withColumns(edge_stats).where("NOT _expires")
    if not hot_keys:
        return _merge_partial_stats(with_edge_stats, list(parts), df.columns)
    middle_stats = _aggregate_full_slices(
        sliced.where(hot_keys.is_hot()), keys, value_col
    )
    salted_stats = middle_stats.withColumn(
        "_salt", explode(sequence(lit(0), "last_salt"))
    )
    with_middle_stats = with_edge_stats.join(
        salted_stats, [*keys, _SLICE, "_salt"], "left"
    )
    return _merge_partial_stats(with_middle_stats, [*parts, "middle"], df.columns)


def _offset_in_span(span: timedelta) -> Column:
    return pmod("event_us", lit(to_micros(span)))


def _slice_by_span(df: DataFrame, keys: Sequence[str], span: timedelta) -> DataFrame:
    return (
        df.repartition(*keys)
        .distinct()
        .withColumns(
            {
                _SLICE: time_bucket_index(col("event_us"), span) * _SLICES_PER_SPAN,
                "_offset": _offset_in_span(span),
                "_is_instant": lit(False),
                "_salt": lit(0),
            }
        )
    )


def _slice_hot_keys(df: DataFrame, hot_keys: HotKeys, span: timedelta) -> DataFrame:
    """Split every span of a hot key at the same boundary offsets.

    A timestamp exactly on a boundary gets its own slice. Its rows have no head or tail frame, so
    they can be salted, which matters when the boundary was sampled because many rows share it.
    """
    boundaries = hot_keys.cuts([_offset_in_span(span)], _SLICES_PER_SPAN // 2 - 1)
    boundaries_passed = col("_passed")
    is_instant = col("_is_instant")
    salt = pmod(F.hash(*df.columns), hot_keys.parts())
    slice_in_span = boundaries_passed * 2 - is_instant.cast("int")
    return (
        df.distinct()
        .withColumn(
            "_passed", when(hot_keys.is_hot(), boundaries.passed()).otherwise(0)
        )
        .withColumn("_is_instant", boundaries.is_on_one(boundaries_passed))
        .withColumns(
            {
                _SLICE: time_bucket_index(col("event_us"), span) * _SLICES_PER_SPAN
                + slice_in_span,
                "_offset": _offset_in_span(span),
                "_salt": when(is_instant, salt).otherwise(0),
            }
        )
    )


def _partial_stats(value_sql: str) -> dict[str, Column]:
    return {
        name: expr(sql.format(value_sql)) for name, sql in _PARTIAL_STATS_SQL.items()
    }


def _aggregate_full_slices(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each slice, merge the statistics of the slices fully contained in its rows' span."""
    slice_stats = df.groupBy(*keys, _SLICE, "_is_instant").agg(
        *alias_columns(_partial_stats(value_col)), F.max("_salt").alias("last_salt")
    )
    frame = (
        Window.partitionBy(*keys).orderBy(_SLICE).rangeBetween(-_SLICES_PER_SPAN, -1)
    )
    contained_slices = F.filter(
        collect_list(when(col("count") > 0, struct(_SLICE, *_PARTIAL_STATS_SQL))).over(
            frame
        ),
        lambda other: col("_is_instant")
        | (other[_SLICE] > col(_SLICE) - _SLICES_PER_SPAN),
    )

    def weighted_mean_sql(term: str) -> str:
        weighted_sum = f"aggregate(parts, 0D, (sum, p) -> sum + p.count * {term})"
        return f"try_divide({weighted_sum}, _middle_count)"

    return (
        slice_stats.select(*keys, _SLICE, "last_salt", contained_slices.alias("parts"))
        .withColumn(
            "_middle_count", expr("aggregate(parts, 0L, (sum, p) -> sum + p.count)")
        )
        .withColumn("_middle_mean", expr(weighted_mean_sql("p.mean")))
        .selectExpr(
            "* EXCEPT (parts)",
            f"{weighted_mean_sql('(p.variance + pow(p.mean - _middle_mean, 2))')} AS _middle_variance",
            "array_min(parts.min) AS _middle_min",
            "array_max(parts.max) AS _middle_max",
            "array_max(parts.last_us) AS _middle_last_us",
        )
    )


def _merge_partial_stats(
    df: DataFrame, parts: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    def stat_columns(stat: str) -> list[str]:
        return [f"_{part}_{stat}" for part in parts]

    counts = stat_columns("count")
    mean_deltas = [f"({mean} - past_mean)" for mean in stat_columns("mean")]
    within_sum_squares = sum_non_null_sql(
        [f"_{part}_count * _{part}_variance" for part in parts]
    )
    total_sum_squares = f"{within_sum_squares} + {pooling_correction_sql(counts, mean_deltas, mean_deltas)}"
    return df.selectExpr(
        "*",
        f"{sum_non_null_sql(counts)} AS past_count",
        f"{pooled_mean_sql(counts, stat_columns('mean'))} AS past_mean",
    ).selectExpr(
        *columns,
        "past_count",
        "past_mean",
        f"sqrt(try_divide({total_sum_squares}, past_count)) AS past_stddev",
        f"least({', '.join(stat_columns('min'))}) AS past_min",
        f"greatest({', '.join(stat_columns('max'))}) AS past_max",
        f"greatest({', '.join(stat_columns('last_us'))}) AS past_last_us",
    )
