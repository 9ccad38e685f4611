"""Sessionize raw alerts into cases and compute long-term alert metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pitlens.functions.money import round_to_cents, total
from pitlens.functions.stats import distinct_sketch
from pitlens.functions.time import (
    DAY,
    HOUR,
    event_time,
    floor_to,
    to_micros,
    time_bucket_index,
)
from pitlens.operators.relational import deduplicate_events, union_all
from pitlens.operators.skew import skew_join, skew_semi_join
from pitlens.operators.trailing import compute_trailing_stats
from pitlens.operators.windows import WINDOW
from pitlens.storage import materialize


def sessionize_alerts(alerts: DataFrame, max_gap: timedelta = WINDOW) -> DataFrame:
    """Sessionize alerts by player and anomaly type, returning one row per session.

    Alerts in the same ``max_gap``-wide time bucket always share a session. They are pre-aggregated,
    so the window functions process only a few rows per hour regardless of a player's alert volume.
    """
    partition_cols = ["player_id", "anomaly_type"]
    detected_us = unix_micros("anomaly_detected_at")
    peak_sort_key = struct(
        col("anomaly_confidence").alias("confidence"), (-detected_us).alias("earliness")
    )
    buckets = alerts.groupBy(
        *partition_cols, time_bucket_index(detected_us, max_gap).alias("stretch")
    ).agg(
        F.min(detected_us).alias("first_us"),
        F.max(detected_us).alias("last_us"),
        count("*").alias("alerts"),
        F.max(peak_sort_key).alias("peak"),
    )
    window_spec = Window.partitionBy(*partition_cols).orderBy("stretch")
    gap_us = col("first_us") - lag("last_us").over(window_spec)
    return (
        buckets.withColumn(
            "episode", count_if(gap_us > to_micros(max_gap)).over(window_spec)
        )
        .groupBy(*partition_cols, "episode")
        .agg(
            timestamp_micros(F.min("first_us")).alias("first_alert_at"),
            timestamp_micros(F.max("last_us")).alias("last_alert_at"),
            F.sum("alerts").alias("alerts"),
            F.max("peak")["confidence"].alias("peak_confidence"),
            timestamp_micros(-F.max("peak")["earliness"]).alias("peak_at"),
        )
        .drop("episode")
    )


def compute_time_to_first_alert(
    alerts: DataFrame, bets: DataFrame, seats: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return when each flagged player was first seen and flagged, and winnings before and after."""
    first_alert = F.min(struct("anomaly_detected_at", "anomaly_type"))
    first_alerts = alerts.groupBy("player_id").agg(
        first_alert["anomaly_detected_at"].alias("first_alert_at"),
        first_alert["anomaly_type"].alias("first_alert_type"),
    )
    base_cols = ["player_id", "event_us"]
    events = union_all(
        deduplicate_events(bets, *base_cols, lit("bet").alias("kind")),
        deduplicate_events(seats, *base_cols, lit("seat").alias("kind")),
        deduplicate_events(
            outcomes,
            *base_cols,
            lit("outcome").alias("kind"),
            round_to_cents("payout").alias("won")
        ),
    ).drop("event_id")
    kind = col("kind")
    is_before_alert = col("event_us") < unix_micros("first_alert_at")
    first_seen_us = F.min(when(kind != "outcome", col("event_us")))
    return (
        skew_join(events, materialize(first_alerts), "player_id", "inner")
        .groupBy("player_id", "first_alert_at", "first_alert_type")
        .agg(
            timestamp_micros(first_seen_us).alias("first_seen_at"),
            count_if((kind == "bet") & is_before_alert).alias("bets_before"),
            total(when(is_before_alert, col("won"))).alias("won_before"),
            total(when(~is_before_alert, col("won"))).alias("won_after"),
        )
        .select(
            "player_id",
            "first_seen_at",
            "first_alert_at",
            "first_alert_type",
            "bets_before",
            "won_before",
            "won_after",
        )
    )


def find_entry_warnings(
    seats: DataFrame, alerts: DataFrame, players: DataFrame, lookback: timedelta
) -> DataFrame:
    """Find seat events whose player has alerts in the preceding ``lookback`` period."""
    entries = seats.select(
        "event_id", "player_id", "table_id", "event_us", "true_count"
    )
    detected_us = unix_micros("anomaly_detected_at").alias("event_us")
    alert_history = alerts.select(
        "player_id", "anomaly_type", detected_us, "anomaly_confidence"
    )
    alert_history = skew_semi_join(alert_history, seats, ["player_id"])
    trailing_stats = compute_trailing_stats(
        union_all(entries, alert_history), ["player_id"], "anomaly_confidence", lookback
    )
    flagged_entries = trailing_stats.where(
        col("event_id").isNotNull() & (col("past_count") > 0)
    )
    player_names = players.select("player_id", "player_name")
    return skew_join(flagged_entries, player_names, "player_id", like=seats).select(
        "event_id",
        "player_id",
        "player_name",
        "table_id",
        event_time().alias("seated_at"),
        "true_count",
        col("past_count").alias("prior_alerts"),
        col("past_max").alias("highest_confidence"),
        timestamp_micros("past_last_us").alias("last_alert_at"),
    )


def build_hourly_player_sketches(alerts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the flagged ``players`` for each hour with alerts."""
    hour_end_us = floor_to(unix_micros("anomaly_detected_at"), HOUR) + to_micros(HOUR)
    return alerts.groupBy(timestamp_micros(hour_end_us).alias("hour_end")).agg(
        distinct_sketch("player_id").alias("players")
    )


def estimate_trailing_day_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flagged players for each hourly sketch and its trailing 24-hour window."""
    hour_offset = col("hours_later")
    window_end = timestamp_micros(
        unix_micros("hour_end") + hour_offset * to_micros(HOUR)
    )
    hourly_estimate = when(hour_offset == 0, hll_sketch_estimate("players"))
    return (
        sketches.withColumn("hours_later", explode(lit(list(range(DAY // HOUR)))))
        .groupBy(window_end.alias("hour_end"))
        .agg(
            F.max(hourly_estimate).alias("players_in_hour"),
            hll_sketch_estimate(hll_union_agg("players")).alias("players_in_day"),
        )
        .where(col("players_in_hour").isNotNull())
    )
