"""Helpers for adding result columns to a DataFrame without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode

from pitlens.operators.relational import unique_column_name

# A hash table of this many 64-bit ids takes a few dozen megabytes.
MAX_BROADCAST_IDS = 2_000_000


def expand_struct(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names.

    The struct is passed through ``explode`` so that it is evaluated once per row: the optimizer
    cannot inline a generator's expression into downstream filters and projections.
    """
    temp_col = unique_column_name(df)
    struct_df = df.withColumn(temp_col, explode(array(fields)))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count ``ids`` and broadcast it if it is small enough, to avoid shuffling document text."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
