"""Event delivery latency and the impact of late data on the streaming detectors."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from pitlens.functions.time import (
    MINUTE,
    SECOND,
    floor_to,
    to_micros,
    time_bucket_index,
)
from pitlens.operators.detectors import filter_bets_with_count
from pitlens.operators.ordered import with_running_aggregates
from pitlens.operators.relational import union_all
from pitlens.operators.skew import skew_join
from pitlens.operators.windows import PANES_PER_WINDOW, pane_end, pane_index
from pitlens.rules import ALLOWED_LATENESS, DETECTOR_RULES, DetectorRules
from pitlens.schemas import PLAYER_TABLE_KEY
from pitlens.storage import materialize


def _select_arrival_times(bets: DataFrame, *columns: str) -> DataFrame:
    return bets.select(
        *columns,
        unix_micros("arrived_at").alias("arrived_us"),
        floor_to(col("event_us"), SECOND).alias("second_us"),
    )


def _watermarks(bets: DataFrame, lateness: timedelta) -> DataFrame:
    """Compute ``watermark_us`` at each arrival time from all strictly earlier arrivals."""
    arrival_times = (
        _select_arrival_times(bets)
        .groupBy("arrived_us")
        .agg(F.max("second_us").alias("second_us"))
    )
    keyed = materialize(arrival_times.withColumn("stream", lit("bets")))
    running_max = with_running_aggregates(
        keyed, ["stream"], ["arrived_us"], peaks={"newest_us": col("second_us")}
    )
    watermark = col("newest_us") - to_micros(lateness)
    return materialize(
        running_max.select("arrived_us", watermark.alias("watermark_us"))
    )


def _count_missed_windows() -> Column:
    """Count how many of a bet's windows, starting from the earliest, had closed when it arrived."""
    pane_lag = pane_index(col("watermark_us")) - pane_index(col("second_us"))
    return least(greatest(pane_lag, lit(0)), lit(PANES_PER_WINDOW)).cast("int")


def find_late_bets(
    bets: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the bets that arrived behind the watermark, with the number of windows each missed."""
    arrivals = _select_arrival_times(bets, "event_id", "table_id", "player_id")
    delay_us = col("watermark_us") - col("second_us")
    return (
        skew_join(arrivals, _watermarks(bets, lateness), "arrived_us", "inner")
        .where(delay_us > 0)
        .distinct()
        .select(
            "event_id",
            "table_id",
            "player_id",
            timestamp_micros("second_us").alias("event_time"),
            timestamp_micros("watermark_us").alias("watermark_at"),
            time_bucket_index(delay_us, SECOND).alias("seconds_late"),
            _count_missed_windows().alias("windows_missed"),
        )
    )


def compare_spread_with_late_drops(
    bets: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    rules: DetectorRules = DETECTOR_RULES,
) -> DataFrame:
    """Return the windows that trigger a bet-spread alert with all bets or with on-time bets only."""
    arrivals = _select_arrival_times(
        filter_bets_with_count(bets), *PLAYER_TABLE_KEY, "bet_amount"
    )
    panes = (
        skew_join(arrivals, _watermarks(bets, lateness), "arrived_us", "inner")
        .groupBy(
            *PLAYER_TABLE_KEY,
            pane_index(col("second_us")).alias("pane"),
            _count_missed_windows().alias("missed"),
        )
        .agg(
            count("*").alias("bets"),
            F.min("bet_amount").alias("low"),
            F.max("bet_amount").alias("high"),
        )
    )

    def count_bets(condition: Column) -> Column:
        return F.sum(when(condition, col("bets")).otherwise(0))

    def alerting_spread(condition: Column) -> Column:
        min_bet = F.min(when(condition, col("low")))
        max_bet = F.max(when(condition, col("high")))
        spread = try_divide(max_bet, min_bet)
        has_min_hands = count_bets(condition) >= rules.spread_min_hands
        return when(has_min_hands & (spread >= rules.spread_threshold), spread)

    include_all = lit(True)
    is_on_time = col("nth") >= col("missed")
    return (
        panes.withColumn("nth", explode(lit(list(range(PANES_PER_WINDOW)))))
        .groupBy(
            *PLAYER_TABLE_KEY, pane_end(col("pane") + col("nth")).alias("window_end")
        )
        .agg(
            count_bets(include_all).alias("bets"),
            count_bets(~is_on_time).alias("dropped_bets"),
            alerting_spread(include_all).alias("full_spread"),
            alerting_spread(is_on_time).alias("live_spread"),
        )
        .dropna(how="all", subset=["full_spread", "live_spread"])
    )


def compute_topic_throughput(
    events_by_topic: Mapping[str, DataFrame], lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute message rate, duplication and delivery delay metrics per topic and arrival minute."""
    arrived_us = unix_micros("arrived_at")
    columns = [
        timestamp_micros(floor_to(arrived_us, MINUTE)).alias("minute_start"),
        "table_id",
        "event_id",
        (arrived_us - col("event_us")).alias("delay_us"),
    ]
    messages = union_all(
        *(
            events.select(lit(topic).alias("topic"), *columns)
            for topic, events in events_by_topic.items()
        )
    )
    return (
        messages.groupBy(*messages.columns)
        .count()
        .groupBy("topic", "minute_start")
        .agg(
            F.sum("count").alias("messages"),
            count("*").alias("distinct_events"),
            count_distinct("table_id").alias("active_tables"),
            (F.sum("count") / MINUTE.total_seconds()).alias("messages_per_second"),
            count_if(col("delay_us") > to_micros(lateness)).alias("delayed_events"),
            F.max("delay_us").alias("max_delay_us"),
        )
    )
