"""Seat sessions, table entry and exit patterns, and playing-decision metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    timestamp_micros,
    when,
)

from pitlens.functions.money import round_to_cents, total
from pitlens.operators.ordered import with_running_aggregates
from pitlens.operators.relational import (
    deduplicate_events,
    filter_by_event_type,
    union_all,
)
from pitlens.operators.skew import skew_join, skew_semi_join
from pitlens.rules import DETECTOR_RULES
from pitlens.schemas import PLAYER_TABLE_KEY
from pitlens.storage import materialize

# Tie-break order for a player's events with the same timestamp.
_SEAT, _UNSEAT, _BET = range(3)


def build_seat_sessions(
    seats: DataFrame, plays: DataFrame, bets: DataFrame
) -> DataFrame:
    """Build one session per seat event, with its unseat event and totals for the bets in between.

    Exit and bet columns are null for open sessions. Seats, unseats and bets are ordered together
    per player and gaming table. Each unseat or bet is assigned to the preceding seating event if
    that event is a seat, which avoids a range join.
    """
    kind = col("kind")

    def tag_events(
        event_kind: int, df: DataFrame, extra_col: Column | str
    ) -> DataFrame:
        return df.select(
            "event_id",
            *PLAYER_TABLE_KEY,
            "event_us",
            lit(event_kind).alias("kind"),
            extra_col
        )

    # Most players are seated from the start of a game, so their bets belong to no seat session.
    stakes = tag_events(_BET, bets, round_to_cents("bet_amount").alias("staked"))
    events = union_all(
        tag_events(_SEAT, seats, "true_count"),
        tag_events(_UNSEAT, filter_by_event_type(plays, "unseat"), "true_count"),
        skew_semi_join(stakes, seats, PLAYER_TABLE_KEY),
    )
    seating_event = when(kind != _BET, struct("kind", "event_id"))
    events_with_previous = with_running_aggregates(
        events,
        PLAYER_TABLE_KEY,
        ["event_us", "kind", "event_id"],
        previous={"move": seating_event},
    )
    session_id = when(kind == _SEAT, col("event_id")).when(
        col("move.kind") == _SEAT, col("move.event_id")
    )

    def max_for_kind(event_kind: int, name: str) -> Column:
        return F.max(when(kind == event_kind, col(name)))

    is_closed = count_if(kind == _UNSEAT) > 0
    return (
        events_with_previous.withColumn("event_id", session_id)
        .where(col("event_id").isNotNull())
        .groupBy("event_id", *PLAYER_TABLE_KEY)
        .agg(
            timestamp_micros(max_for_kind(_SEAT, "event_us")).alias("seated_at"),
            timestamp_micros(max_for_kind(_UNSEAT, "event_us")).alias("left_at"),
            max_for_kind(_SEAT, "true_count").alias("entry_count"),
            max_for_kind(_UNSEAT, "true_count").alias("exit_count"),
            when(is_closed, count_if(kind == _BET)).alias("bets"),
            when(is_closed, total("staked")).alias("total_staked"),
        )
    )


def compute_wonging_consistency(
    seats: DataFrame,
    plays: DataFrame,
    favourable_count: float = DETECTOR_RULES.favourable_count,
) -> DataFrame:
    """Aggregate true counts at table entry and exit for each player with a seat event.

    A single favourable entry can be chance. Repeatedly entering at high counts and leaving at low
    counts indicates back-counting.
    """
    favourable_entries = count_if(col("true_count") >= favourable_count)
    entry_stats = (
        deduplicate_events(seats, "player_id", "true_count")
        .groupBy("player_id")
        .agg(
            count("*").alias("entries"),
            favourable_entries.alias("favourable_entries"),
            (favourable_entries / count("*")).alias("favourable_share"),
            avg("true_count").alias("mean_entry_count"),
        )
    )
    exit_stats = (
        deduplicate_events(
            filter_by_event_type(plays, "unseat"), "player_id", "true_count"
        )
        .groupBy("player_id")
        .agg(count("*").alias("exits"), avg("true_count").alias("mean_exit_count"))
    )
    active_player_id = explode(array_distinct("active_player_ids")).alias("player_id")
    round_counts = (
        deduplicate_events(
            filter_by_event_type(plays, "round_start"), "active_player_ids"
        )
        .select(active_player_id)
        .groupBy("player_id")
        .agg(count("*").alias("rounds_present"))
    )
    joined = entry_stats.join(exit_stats, "player_id", "left").join(
        round_counts, "player_id", "left"
    )
    return joined.fillna(0, ["exits", "rounds_present"])


def compute_action_deviation(
    plays: DataFrame, favourable_count: float = DETECTOR_RULES.favourable_count
) -> DataFrame:
    """Compute how often each player deviates from the most common action across all players.

    The most common action is determined per hand value and dealer upcard.
    """
    hand_state_cols = ["player_hand_value", "dealer_upcard_value"]
    required_cols = ["player_id", "player_action", *hand_state_cols]
    is_high_count = (col("true_count") >= favourable_count).alias("is_high")
    actions = materialize(
        deduplicate_events(
            filter_by_event_type(plays, "action").dropna(subset=required_cols),
            *required_cols,
            is_high_count
        ).drop("event_id")
    )
    most_frequent_action = min_by(
        "player_action", struct(-col("count"), "player_action")
    )
    baseline_actions = (
        actions.groupBy(*hand_state_cols, "player_action")
        .count()
        .groupBy(*hand_state_cols)
        .agg(most_frequent_action.alias("usual_action"))
    )
    is_deviation = col("player_action") != col("usual_action")
    return (
        skew_join(actions, materialize(baseline_actions), hand_state_cols)
        .groupBy("player_id")
        .agg(
            count("*").alias("actions"),
            count_if(is_deviation).alias("deviations"),
            (count_if(is_deviation) / count("*")).alias("deviation_rate"),
            count_if("is_high").alias("high_count_actions"),
            count_if(is_deviation & col("is_high")).alias("high_count_deviations"),
        )
    )
