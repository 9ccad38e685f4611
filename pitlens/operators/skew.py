"""Detect hot keys and mitigate data skew in joins and aggregations."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from pitlens.operators.relational import unique_column_name
from pitlens.session import shuffle_partitions
from pitlens.storage import materialize

# A key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS = 2_000

_BUCKETS_PER_PARTITION = 64
_MAX_BUCKETS = 2**18
_SPLITS_PER_PARTITION = 8
_MAX_RANGE_BOUNDARIES = 20_000
_MIN_RANGE_ROWS = 20_000
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLE_ROWS = 500_000
_BLOOM_FILTER_WORDS = 2**20
_UNHASHABLE_TYPE = re.compile(r"\b(map<|variant\b)")


class HotKeys:
    """Detects keys with more rows than an average shuffle partition. Falsy if there are none.

    A single pass over the key columns counts rows in a fixed number of hash buckets, so neither
    the shuffle nor the result grows with the data. There are no false negatives. Keys that share a
    bucket with a hot key are also treated as hot, which adds a little overhead but does not affect
    results.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        num_partitions = max(shuffle_partitions(df.sparkSession), 8)
        num_buckets = min(num_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
        self._rows = df
        # Cast to string so that join keys hash the same on both sides even if integer types differ.
        string_keys = ", ".join(f"string({key})" for key in keys)
        self._bucket = f"pmod(xxhash64({string_keys}), {num_buckets})"
        bucket_counts = df.groupBy(expr(self._bucket).alias("bucket")).count()
        large_buckets = expr(
            f"collect_list((bucket, count)) FILTER (WHERE count > {MIN_HOT_ROWS})"
        )
        avg_partition_rows, candidates = bucket_counts.agg(
            F.sum("count") / num_partitions, large_buckets
        ).first()
        hot_buckets = {
            bucket: row_count
            for bucket, row_count in candidates
            if row_count > avg_partition_rows
        }
        self._hot_row_count = sum(hot_buckets.values())
        self._parts = {
            bucket: math.ceil(row_count / avg_partition_rows * _SPLITS_PER_PARTITION)
            for bucket, row_count in hot_buckets.items()
        }

    def __bool__(self) -> bool:
        return bool(self._parts)

    def is_hot(self) -> Column:
        """Return whether a row's key is hot."""
        return expr(f"{self._bucket} IN ({', '.join(map(str, self._parts)) or -1})")

    def parts(self) -> Column:
        """Return the number of splits for a row's key."""
        if not self:
            return lit(1)
        map_entries = ", ".join(
            f"{bucket}L, {num_splits}" for bucket, num_splits in self._parts.items()
        )
        return when(
            self.is_hot(), expr(f"map({map_entries})[{self._bucket}]")
        ).otherwise(1)

    def cuts(
        self, order_by: Sequence[Column | str], at_most: int = _MAX_RANGE_BOUNDARIES
    ) -> "Cuts":
        """Return range boundaries on ``order_by`` that split the hot-key rows into small slices.

        The boundaries are sampled from those rows, so slices stay small for any value distribution.
        """
        sort_key = struct(*order_by)
        sample_size = min(sum(self._parts.values()), at_most // 2)
        hot_sort_keys = self._rows.where(self.is_hot()).select(sort_key.alias("cut"))
        sample = hot_sort_keys.sample(
            min(sample_size / self._hot_row_count, 1.0), seed=0
        )
        boundaries = sample.agg(
            sort_array(F.slice(collect_set("cut"), 1, at_most)).alias("cuts")
        )
        return Cuts.at(sort_key, boundaries)


@dataclass(frozen=True)
class Cuts:
    """A sort key (``place``) and a sorted literal array of ``count`` range boundaries (``places``)."""

    place: Column
    places: Column
    count: int

    @classmethod
    def at(cls, sort_key: Column, boundaries: DataFrame) -> "Cuts":
        """Build from a single-row DataFrame whose ``cuts`` column holds the sorted boundaries."""
        count, boundaries_json = boundaries.select(
            size("cuts"), to_json("cuts")
        ).first()
        return cls(
            sort_key,
            from_json(lit(boundaries_json), boundaries.schema["cuts"].dataType),
            count,
        )

    def passed(self) -> Column:
        """Count the boundaries at or before the row's sort key, using binary search."""

        def advance(index: Column, stride: Column) -> Column:
            is_at_or_after = get(self.places, index + stride - 1) <= self.place
            return when(is_at_or_after, index + stride).otherwise(index)

        strides = [2**power for power in range(self.count.bit_length(), -1, -1)]
        return aggregate(lit(strides), lit(0), advance)

    def is_on_one(self, range_index: Column) -> Column:
        """Return whether the sort key equals the lower bound of ``range_index`` (from ``passed``)."""
        return get(self.places, range_index - 1).eqNullSafe(self.place)


def compute_range_boundaries(
    df: DataFrame, order_by: Sequence[str], max_rows: int
) -> Cuts:
    """Compute boundaries on ``order_by`` that split the rows into ranges of roughly equal size.

    There is one range per shuffle partition, unless the ranges would be too small or exceed
    ``max_rows``. The boundaries are chosen from a sample of bounded size.
    """
    sort_key = struct(*order_by)
    row_count = df.count()
    range_size = min(
        max(row_count / shuffle_partitions(df.sparkSession), _MIN_RANGE_ROWS), max_rows
    )
    fraction = min(
        _SAMPLES_PER_RANGE / range_size, _MAX_SAMPLE_ROWS / max(row_count, 1), 1.0
    )
    step = max(round(range_size * fraction), 1)
    sample = df.select(sort_key.alias("cut")).sample(fraction, seed=0)
    boundaries = F.filter(
        sort_array(collect_list("cut")), lambda _, i: (i + 1) % step == 0
    )
    return Cuts.at(sort_key, sample.agg(boundaries.alias("cuts")))


def deduplicate_for_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows before grouping them by ``keys``.

    Without hot keys, both steps share one shuffle. With hot keys, the rows are partitioned by all
    columns instead, and each step pre-aggregates before its own shuffle.
    """
    return (df if HotKeys(df, keys) else df.repartition(*keys)).distinct()


def deduplicate_hot_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate only the hot-key rows, passing the rest through without a shuffle.

    Use this before a shuffle that cannot pre-aggregate, which would send all duplicates to one task.
    """
    hot_keys = HotKeys(df, keys)
    return (
        df.where(~hot_keys.is_hot()).union(df.where(hot_keys.is_hot()).distinct())
        if hot_keys
        else df
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


class SkewedFacts:
    """A fact table with skewed join keys that can be joined to dimension tables.

    A dimension within the broadcast threshold is broadcast. Otherwise, hot keys are salted on the
    fact side and the matching dimension rows are replicated for each salt. Adaptive query execution
    alone is not enough, because it skips skew handling when one side is an aggregate on the join
    key. A stream cannot be profiled in advance, so all its keys are treated as hot.

    Args:
        like: a DataFrame with the same key distribution that is cheaper to scan than ``facts``.
    """

    def __init__(
        self, facts: DataFrame, on: str | Sequence[str], like: DataFrame | None = None
    ):
        self._facts = facts
        self._keys = [on] if isinstance(on, str) else list(on)
        self._like = facts if like is None else like

    def join(self, dimension: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to ``dimension``. ``how`` must be inner, left, left_semi or left_anti."""
        if can_broadcast(dimension):
            return self._facts.join(broadcast(dimension), self._keys, how)
        if self._like.isStreaming:
            num_salts = lit(shuffle_partitions(dimension.sparkSession))
        elif self._hot_keys:
            num_salts = self._hot_keys.parts()
        else:
            return self._facts.join(dimension, self._keys, how)
        # Neither term depends on row order, so a retried task assigns each row the same salt.
        # The partition ID also spreads identical rows across salts.
        salt_hash = _row_hash(self._facts).cast("bigint") + spark_partition_id()
        salt_column = unique_column_name(self._facts, "salt")
        salted = self._facts.withColumn(
            salt_column, pmod(salt_hash, num_salts).cast("int")
        )
        replicated = dimension.withColumn(
            salt_column, explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self._keys, salt_column], how).drop(
            salt_column
        )

    @cached_property
    def _hot_keys(self) -> HotKeys:
        return HotKeys(self._like, self._keys)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns of hashable types, quoting their names to handle special characters."""
    names = (name for name, dtype in df.dtypes if not _UNHASHABLE_TYPE.search(dtype))
    return F.hash(*(f"`{name.replace('`', '``')}`" for name in names))


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a single skew-aware join of ``facts`` to ``dimension``. See ``SkewedFacts``."""
    return SkewedFacts(facts, on, like).join(dimension, how)


def skew_semi_join(
    facts: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the facts whose key also occurs in ``other``. Either side may have hot keys."""
    distinct_keys = other.select(*keys).distinct()
    # Spark often overestimates the distinct keys; materialize to base broadcasting on actual size.
    if not can_broadcast(distinct_keys):
        distinct_keys = materialize(distinct_keys)
    return skew_join(facts, distinct_keys, keys, "left_semi")


def apply_bloom_filter(
    facts: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the facts whose key occurs in ``other``, plus a few false positives.

    The facts are not shuffled. Use this before ``skew_semi_join`` when very few facts will match.
    The Bloom filter has a fixed size, so it can always be broadcast. With three million keys, the
    false positive rate is 0.5%.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    one = lit(1).cast("bigint")
    # Shift amounts wrap modulo 64, so each of these selects one bit of the word.
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftrightunsigned(key_hash, offset).cast("int")
        )
        for offset in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return facts.join(broadcast(bloom_filter), might_contain, "left_semi")
