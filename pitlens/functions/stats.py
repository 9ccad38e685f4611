"""Statistics that stay finite on constant input.

Constant input is common because most players bet flat. On it, ``corr`` divides by zero and the
textbook formula over raw sums returns NaN, which Spark orders above every threshold. These helpers
use centred sums and detect constant columns by comparing their minimum and maximum.

Long formulas are built as SQL strings, which take one JVM call instead of one per operator.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hll_sketch_agg, when, xxhash64

FLOAT_TOLERANCE = 1e-12


def distinct_sketch(*columns: Column | str) -> Column:
    """Aggregate: build a mergeable HyperLogLog sketch of the columns' distinct values.

    The sketch uses at most 16 kB and has a standard error of 0.8%. Values are hashed first because
    it accepts only one column and would skip empty strings.
    """
    return hll_sketch_agg(xxhash64(*columns), 14)


def exceeds_threshold(statistic: Column, threshold: Column | float) -> Column:
    """Check whether a statistic exceeds a threshold by more than the floating-point tolerance.

    Round-number stakes can hit a threshold exactly, and the result must not depend on
    summation order.
    """
    return statistic > threshold + FLOAT_TOLERANCE


def has_multiple_values(col_name: str) -> Column:
    """Aggregate: check whether the group has at least two distinct values."""
    return F.min(col_name) < F.max(col_name)


def correlation(x: str, y: str) -> Column:
    """Aggregate: compute Pearson's r for two non-null columns; null if either is constant."""
    r = expr(pearson_sql(f"covar_pop({x}, {y})", f"var_pop({x})", f"var_pop({y})"))
    return when(has_multiple_values(x) & has_multiple_values(y), r)


def pearson_sql(sxy: str, sxx: str, syy: str) -> str:
    """Build SQL for Pearson's r from centred sums of products, clamped to [-1, 1] and never NaN."""
    r = f"try_divide({sxy}, sqrt({sxx}) * sqrt({syy}))"
    return (
        f"CASE WHEN abs({r}) <= 1 THEN {r} WHEN NOT isnan({r}) THEN signum({sxy}) END"
    )


def pooled_mean_sql(counts: Sequence[str], means: Sequence[str]) -> str:
    """Build SQL for the pooled mean of disjoint groups, ignoring missing (null) groups."""
    weighted = [f"{count} * {mean}" for count, mean in zip(counts, means, strict=True)]
    return f"try_divide({sum_non_null_sql(weighted)}, {sum_non_null_sql(counts)})"


def pooling_correction_sql(
    counts: Sequence[str], x_offsets: Sequence[str], y_offsets: Sequence[str]
) -> str:
    """Build SQL for the correction term added when pooling groups' centred sums of products.

    Follows Chan, Golub and LeVeque. The offsets are each group's mean minus the pooled mean.
    """
    groups = zip(counts, x_offsets, y_offsets, strict=True)
    return sum_non_null_sql([f"{count} * {dx} * {dy}" for count, dx, dy in groups])


def sum_non_null_sql(terms: Sequence[str]) -> str:
    """Build SQL that sums the terms, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({term}, 0)" for term in terms) + ")"
