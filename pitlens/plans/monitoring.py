"""Jobs that monitor the event streams."""

from pyspark.sql import DataFrame, SparkSession

from pitlens.operators import delivery
from pitlens.schemas import TABLE_TOPICS
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.streaming.floor import FLOOR_ACTIVITY, build_floor_activity_job
from pitlens.streaming.job import BACKLOG, StreamOptions
from pitlens.streaming.runner import StreamRunner


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message rate, duplicates and delivery latency per topic and minute."""
    catalog = Catalog(spark, data_dir)
    topic_dfs = {topic: catalog.read(table) for table, topic in TABLE_TOPICS.items()}
    return delivery.compute_topic_throughput(topic_dfs)


def late_bet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bets that arrive behind the watermark and count the detector windows each misses."""
    return delivery.find_late_bets(Catalog(spark, data_dir).bets)


def bet_spread_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bet-spread alerts with and without dropping late bets."""
    return delivery.compare_spread_with_late_drops(Catalog(spark, data_dir).bets)


def approx_floor_activity_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG
) -> DataFrame:
    """Estimate distinct player, gaming table and round counts per detector window."""
    warehouse = Warehouse.at(spark, output)
    StreamRunner(Catalog(spark, data_dir), warehouse, options).run(
        build_floor_activity_job(warehouse)
    )
    return warehouse.table(FLOOR_ACTIVITY).read()
