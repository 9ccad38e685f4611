"""KPIs and panel queries for the surveillance dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    log10,
    sort_array,
    when,
)

from pitlens.functions.money import round_to_cents, safe_divide, divide_and_round
from pitlens.functions.time import TimeRange
from pitlens.operators.relational import deduplicate_events, latest_event
from pitlens.operators.skew import skew_join, skew_semi_join
from pitlens.rules import (
    CARD_COUNTING,
    DEALER_ID,
    EXPECTED_ROLES,
    HIGH_BET_SPREAD,
    HIGH_CONFIDENCE,
    WONGING_ENTRY,
)

# Maps each anomaly type to its column name in the dashboard panels.
PANEL_COLUMNS = {
    CARD_COUNTING: "card_counting",
    HIGH_BET_SPREAD: "high_bet_spread",
    WONGING_ENTRY: "wonging_entry",
}

_OBSERVATION_COLUMNS = [
    "player_id",
    "event_us",
    "event_id",
    "table_id",
    "bankroll_after",
]


def filter_alerts_by_time(alerts: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return the alerts detected within the given time range."""
    return alerts.where(time_range.contains(col("anomaly_detected_at")))


def aggregate_player_alerts(alerts: DataFrame) -> DataFrame:
    """Compute additive per-player aggregates for the KPIs. Supports batch and streaming input."""
    return alerts.groupBy("player_id").agg(*_tallies())


def _tallies() -> list[Column]:
    anomaly_type = col("anomaly_type")
    confidence = col("anomaly_confidence")
    return [
        count("*").alias("total_anomalies"),
        count_if(confidence > HIGH_CONFIDENCE).alias("high_confidence"),
        F.sum(confidence).alias("confidence_sum"),
        *(
            count_if(anomaly_type == kind).alias(name)
            for kind, name in PANEL_COLUMNS.items()
        ),
    ]


def compute_kpis(alerts: DataFrame) -> DataFrame:
    """Compute all KPIs in a single row. Column pruning skips any that are not selected."""
    return _select_kpis(
        alerts.agg(*_tallies(), count_distinct("player_id").alias("unique_players"))
    )


def compute_kpis_from_aggregates(player_aggs: DataFrame) -> DataFrame:
    """Compute the same row as ``compute_kpis`` from the output of ``aggregate_player_alerts``."""
    metric_columns = [name for name in player_aggs.columns if name != "player_id"]
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns]
    return _select_kpis(player_aggs.agg(*sums, count("*").alias("unique_players")))


def _select_kpis(totals: DataFrame) -> DataFrame:
    return totals.select(
        "total_anomalies",
        "unique_players",
        "high_confidence",
        safe_divide(col("confidence_sum") * 100, col("total_anomalies")).alias(
            "avg_confidence"
        ),
        *PANEL_COLUMNS.values(),
    )


def compute_detection_accuracy(alerts: DataFrame, players: DataFrame) -> DataFrame:
    """Compute the percentage of each detector's alerts that match the player's true role."""
    alert_counts = alerts.groupBy("player_id", "anomaly_type").count()
    with_roles = alert_counts.join(
        players.select("player_id", "player_role"), "player_id", "left"
    )

    def accuracy_pct(anomaly_type: str) -> Column:
        alert_count = when(col("anomaly_type") == anomaly_type, col("count")).otherwise(
            0
        )
        role_matches = col("player_role").isin(*EXPECTED_ROLES[anomaly_type])
        return divide_and_round(
            F.sum(when(role_matches, alert_count).otherwise(0)) * 100,
            F.sum(alert_count),
            5,
            2,
        )

    return with_roles.agg(
        *(accuracy_pct(kind).alias(name) for kind, name in PANEL_COLUMNS.items())
    )


def get_table_feed(feed: DataFrame, players: DataFrame, table_id: str) -> DataFrame:
    """Return one gaming table's deduplicated feed with player names, newest first."""
    table_events = feed.where(col("table_id") == table_id)
    deduplicated = deduplicate_events(
        table_events, "event_time", "event_type", "player_id", "summary"
    )
    display_name = (
        when(col("player_id").isNull(), "")
        .when(col("player_id") == DEALER_ID, "DEALER")
        .otherwise(coalesce("player_name", "player_id"))
    )
    return (
        skew_join(
            deduplicated,
            players.select("player_id", "player_name"),
            "player_id",
            like=table_events,
        )
        .select(
            "event_id",
            "event_time",
            col("event_type").alias("event_label"),
            display_name.alias("player"),
            col("summary").alias("details"),
        )
        .orderBy(desc("event_time"), "event_id")
    )


def get_active_tables(feed: DataFrame) -> DataFrame:
    """Return the distinct gaming table ids in the feed, sorted."""
    return feed.select("table_id").distinct().orderBy("table_id")


def build_teams_panel(teams: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return suspected teams last detected in the time range, with arrays formatted as strings."""
    return teams.where(time_range.contains(col("detected_at"))).select(
        "detected_team_id",
        "team_detection_accuracy",
        "member_count",
        "team_correlation",
        array_join("actual_team_names", ", ").alias("actual_team_names"),
        array_join("player_ids", ", ").alias("members"),
    )


def rank_threats(
    alerts: DataFrame, players: DataFrame, observations: DataFrame
) -> DataFrame:
    """Rank flagged, registered players by descending threat score.

    The score is log10(confidence * alert count * profit), floored at 0, so a player with no known
    profit scores 0. Each player's current table and bankroll come from their latest row in
    ``observations`` (events with ``table_id`` and ``bankroll_after``).
    """
    flagged_players = (
        alerts.groupBy("player_id", "anomaly_type")
        .agg(
            count("*").alias("alerts"), F.max("anomaly_confidence").alias("confidence")
        )
        .groupBy("player_id")
        .agg(
            array_join(sort_array(collect_list("anomaly_type")), ", ").alias(
                "anomaly_types"
            ),
            F.sum("alerts").alias("anomaly_count"),
            F.max("confidence").cast("decimal(3,2)").alias("highest_confidence"),
        )
    )
    latest_observations = (
        skew_semi_join(observations.select(_OBSERVATION_COLUMNS), alerts, ["player_id"])
        .groupBy("player_id")
        .agg(latest_event("table_id", "bankroll_after").alias("latest"))
        .select("player_id", "latest.table_id", "latest.bankroll_after")
    )
    profit = (round_to_cents("bankroll_after") - col("initial_bankroll")).try_cast(
        "decimal(13,2)"
    )
    raw_score = (
        col("highest_confidence") * col("anomaly_count") * greatest(profit, lit(0))
    )
    return (
        flagged_players.join(
            players.select("player_id", "player_name", "initial_bankroll"), "player_id"
        )
        .join(latest_observations, "player_id", "left")
        .select(
            "player_id",
            "player_name",
            col("table_id").alias("current_table"),
            "anomaly_types",
            "anomaly_count",
            "highest_confidence",
            profit.alias("net_profit"),
            log10(greatest(raw_score, lit(1)))
            .cast("decimal(5,2)")
            .alias("threat_score"),
        )
        # Most players tie at 0; adding the id to the sort key avoids skewed range partitions.
        .orderBy(desc("threat_score"), "player_id")
    )
