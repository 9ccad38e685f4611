"""Tests that a hot key holding a third of the rows is distributed across tasks."""

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id, when

from pitlens.functions.time import MINUTE
from pitlens.operators.ordered import with_running_aggregates
from pitlens.operators.skew import HotKeys, deduplicate_for_grouping, skew_join
from pitlens.operators.trailing import compute_trailing_stats
from tests.support.compare import values

ROW_COUNT = 30_000


@pytest.fixture
def cluster(spark):
    """Return a session without auto-broadcast or partition coalescing, to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def facts(cluster):
    return cluster.range(0, ROW_COUNT, 1, 12).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id * 720000 AS event_us", "1 AS one"
    )


def get_max_rows_per_task(df, computed_col: str) -> int:
    by_task = df.select(spark_partition_id().alias("task"), computed_col).groupBy(
        "task"
    )
    return max(values(by_task.agg(count(computed_col).alias("rows")), "rows"))


def test_detects_dominant_key_as_hot(facts):
    hot_keys = HotKeys(facts, ["key"])
    keys = values(facts.where(hot_keys.is_hot()).select("key").distinct(), "key")
    assert -1 in keys and len(keys) < 5
    assert not HotKeys(facts.where("key >= 0"), ["key"])


@pytest.mark.parametrize(
    "columns", [["key", "event_us"], ["key"]], ids=["distinct", "identical"]
)
def test_skew_join_distributes_hot_key(facts, columns):
    lookup_df = facts.groupBy("key").agg(count("*").alias("detail"))
    joined_df = skew_join(facts.select(columns), lookup_df, "key")
    assert joined_df.where("detail > 0").count() == ROW_COUNT
    assert get_max_rows_per_task(joined_df, "detail") < ROW_COUNT / 6


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cluster, facts, how):
    lookup_df = cluster.createDataFrame(
        [(-1, "a"), (-1, "b"), (7, "c")], "key long, detail string"
    )
    salted_df = skew_join(facts, lookup_df, "key", how)
    plain_df = facts.join(lookup_df, "key", how)
    assert values(salted_df, *plain_df.columns) == values(plain_df, *plain_df.columns)


@pytest.mark.parametrize(
    "speed_up",
    [1, 720_000, 10**12],
    ids=["over six hours", "within a second", "at one instant"],
)
def test_ordered_operators_distribute_hot_key(facts, speed_up):
    df = facts.withColumns(
        {"id": col("event_us"), "event_us": expr(f"event_us div {speed_up}")}
    )
    running_df = with_running_aggregates(
        df, ["key"], ["event_us", "id"], totals={"nth": col("one")}
    )
    assert get_max_rows_per_task(running_df, "nth") < ROW_COUNT / 8
    assert (
        get_max_rows_per_task(
            compute_trailing_stats(df, ["key"], "one", 30 * MINUTE), "past_max"
        )
        < ROW_COUNT / 8
    )


def test_deduplicates_before_shuffle(facts):
    duplicated_df = facts.withColumn("event_us", when(col("key") >= 0, col("event_us")))
    deduplicated_df = deduplicate_for_grouping(duplicated_df, ["key"])
    assert (
        "RepartitionByExpression"
        not in deduplicated_df._jdf.queryExecution().toString()
    )
    assert deduplicated_df.count() == ROW_COUNT * 2 / 3 + 1


def test_salting_preserves_columns_of_any_name_and_type(cluster, facts):
    edge_case_df = facts.selectExpr(
        "key", "1 AS SALT_0", "2 AS `a.b`", "map(0, 3) AS `c``d`"
    )
    joined_df = skew_join(
        edge_case_df, cluster.range(-1, 1000).toDF("key"), "key", "inner"
    )
    assert joined_df.dtypes == edge_case_df.dtypes
    assert joined_df.where("SALT_0 + `a.b` = `c``d`[0]").count() == ROW_COUNT
