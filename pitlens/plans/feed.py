"""Jobs that build the human-readable game feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from pitlens.functions.time import TimeRange, utc_date
from pitlens.operators.feed import build_hand_history, render_feed
from pitlens.operators.relational import union_all
from pitlens.plans.defaults import AS_OF
from pitlens.sinks.specs import GAME_EVENTS
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.streaming.feed import build_feed_job
from pitlens.streaming.job import BACKLOG, StreamOptions
from pitlens.streaming.runner import StreamRunner

# Two loads whose arrival-time ranges overlap by two hours.
OVERLAPPING_LOADS = (
    TimeRange(end=AS_OF - timedelta(hours=2, microseconds=1)),
    TimeRange(start=AS_OF - timedelta(hours=4)),
)


def game_feed_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
) -> DataFrame:
    """Union the four event streams into one deduplicated, human-readable feed."""
    warehouse = Warehouse.at(spark, output)
    StreamRunner(Catalog(spark, data_dir), warehouse, options).run(
        build_feed_job(warehouse)
    )
    return warehouse.table(GAME_EVENTS).read()


def card_action_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the card and action events excluded from the live feed, for a full hand history."""
    return build_hand_history(Catalog(spark, data_dir).plays)


def feed_overlap_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    loads: Sequence[TimeRange] = OVERLAPPING_LOADS,
) -> DataFrame:
    """Load overlapping feed batches and count inserted and duplicate rows per load and date."""
    feed = Warehouse.at(spark, output).table(GAME_EVENTS)
    events = Catalog(spark, data_dir).events
    load_dfs = []
    for load_no, arrival_range in enumerate(loads, start=1):
        batch_df = render_feed(events.where(arrival_range.contains(col("arrived_at"))))
        inserted_df = feed.insert_new(batch_df.distinct()).withColumn(
            "is_inserted", lit(True)
        )
        load_dfs.append(
            union_all(batch_df, inserted_df).withColumn("load_no", lit(load_no))
        )
    return (
        union_all(*load_dfs)
        .groupBy("load_no", utc_date("event_time").alias("event_date"))
        .agg(
            count_if(col("is_inserted").isNull()).alias("offered"),
            count("is_inserted").alias("inserted"),
        )
        .withColumn("ignored", col("offered") - col("inserted"))
    )
