"""Evaluation of the detectors and the team job against the roster's ground-truth roles and teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    min_by,
    size,
    struct,
    when,
)

from pitlens.functions.money import safe_divide
from pitlens.functions.stats import exceeds_threshold
from pitlens.operators.detectors import compute_bet_window_stats
from pitlens.operators.relational import union_all
from pitlens.operators.roster import with_roles
from pitlens.operators.skew import skew_join
from pitlens.rules import ANOMALY_TYPES, CASUAL_ROLE


def compute_detector_recall(
    alerts: DataFrame, bets: DataFrame, seats: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute the number and fraction of active players flagged, per detector and true role."""
    active_players = union_all(bets.select("player_id"), seats.select("player_id"))
    alert_counts = [count_if(col("anomaly_type") == kind) for kind in ANOMALY_TYPES]
    per_player = (
        union_all(active_players, alerts.select("player_id", "anomaly_type"))
        .groupBy("player_id")
        .agg(
            map_from_arrays(lit(list(ANOMALY_TYPES)), array(*alert_counts)).alias(
                "by_type"
            )
        )
    )
    return (
        with_roles(per_player, players)
        .select("player_role", explode("by_type").alias("anomaly_type", "alerts"))
        .groupBy("anomaly_type", "player_role")
        .agg(
            count("*").alias("players"),
            count_if(col("alerts") > 0).alias("flagged_players"),
            F.sum("alerts").alias("alerts"),
        )
        .withColumn("flag_rate", col("flagged_players") / col("players"))
    )


def sweep_counting_thresholds(
    bets: DataFrame,
    players: DataFrame,
    min_hands: Sequence[int] = (10, 20, 40),
    threshold_pcts: Sequence[int] = range(30, 91, 5),
) -> DataFrame:
    """Compute the card-counting detector's precision and recall over a grid of its two thresholds.

    A single pass finds each player's maximum correlation for every ``min_hands`` value. Comparing
    these maxima with each correlation threshold is enough to evaluate the whole grid.
    """
    corr = col("count_corr")
    max_corrs = [F.max(when(col("hand_count") >= hands, corr)) for hands in min_hands]
    per_player = (
        union_all(compute_bet_window_stats(bets), bets.select("player_id"))
        .groupBy("player_id")
        .agg(map_from_arrays(lit(list(min_hands)), array(*max_corrs)).alias("best"))
        .join(players, "player_id")
        .select("best", (col("player_role") != CASUAL_ROLE).alias("is_positive"))
    )
    # This row keeps the grid complete when there are no players, without affecting any count.
    placeholder_row = bets.sparkSession.range(1).select(
        map_from_arrays(lit(list(min_hands)), lit([0.0] * len(min_hands))).alias("best")
    )
    is_positive = col("is_positive")
    is_flagged = exceeds_threshold(corr, col("threshold_pct") / 100).eqNullSafe(True)
    true_positives = col("true_positives")
    return (
        union_all(per_player, placeholder_row)
        .select(is_positive, explode("best").alias("min_hands", "count_corr"))
        .withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .groupBy("min_hands", "threshold_pct")
        .agg(
            count_if(is_flagged & is_positive).alias("true_positives"),
            count_if(is_flagged & ~is_positive).alias("false_positives"),
            count_if(~is_flagged & is_positive).alias("false_negatives"),
        )
        .withColumn(
            "flag_precision",
            safe_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "flag_recall",
            safe_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


def evaluate_team_recovery(players: DataFrame, detected_teams: DataFrame) -> DataFrame:
    """Match each true team to the closest stored detected team by Jaccard similarity.

    Joining on ``player_id`` limits the comparison to teams that share a member.
    """
    true_members = players.where(col("team_id").isNotNull()).select(
        "player_id", "team_id"
    )
    detected_members = detected_teams.withColumn(
        "listed", array_distinct(array_compact("player_ids"))
    )
    detected_members = detected_members.withColumn("suspects", size("listed")).select(
        "detected_team_id", "suspects", explode("listed").alias("player_id")
    )
    detected_players = detected_members.select(
        "player_id", lit(True).alias("is_found")
    ).distinct()
    true_teams = (
        true_members.join(detected_players, "player_id", "left")
        .groupBy("team_id")
        .agg(count("*").alias("team_size"), count("is_found").alias("members_found"))
    )
    overlaps = (
        skew_join(detected_members, true_members, "player_id", "inner")
        .groupBy("team_id", "detected_team_id", "suspects")
        .agg(count("*").alias("shared_members"))
    )
    intersection_size = col("shared_members")
    jaccard = intersection_size / (
        col("team_size") + col("suspects") - intersection_size
    )
    match = struct("detected_team_id", intersection_size, jaccard.alias("jaccard"))
    best_matches = (
        skew_join(overlaps, true_teams, "team_id", like=true_members)
        .groupBy("team_id")
        .agg(min_by(match, struct(-jaccard, "detected_team_id")).alias("best"))
    )
    return (
        true_teams.join(best_matches, "team_id", "left")
        .select("team_id", "team_size", "members_found", "best.*")
        .fillna(0, ["shared_members", "jaccard"])
    )
