"""Aggregations by game, round and player session.

Events have no game id. A game begins with a ``round_start`` for round 1, and an event's ``game_no``
is the number of games started at its gaming table at or before its timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pitlens.functions.money import (
    MONEY_TYPE,
    round_to_cents,
    coalesce_zero,
    safe_divide,
    divide_and_round,
    total,
)
from pitlens.functions.time import SECOND, to_micros, time_bucket_index
from pitlens.operators.ordered import with_running_aggregates, aggregate_over_intervals
from pitlens.operators.relational import (
    deduplicate_events,
    latest_event,
    alias_columns,
    filter_by_event_type,
    union_all,
)
from pitlens.operators.roster import with_table_settings
from pitlens.operators.skew import deduplicate_for_grouping, skew_join
from pitlens.rules import SESSION_LIMIT_DEFAULTS
from pitlens.schemas import ROUND_KEY
from pitlens.storage import materialize

GAME_KEY = ["table_id", "game_no"]
SESSION_KEY = ["player_id", *GAME_KEY]

# Maps each count column to the ``hand_result`` values it includes.
RESULT_GROUPS = {
    "hands_won": ("win", "blackjack"),
    "hands_lost": ("loss", "bust", "surrender"),
    "hands_pushed": ("push",),
}


def with_game_no(df: DataFrame, plays: DataFrame) -> DataFrame:
    """Deduplicate ``df`` and add ``game_no``. Requires ``table_id`` and ``event_us`` columns.

    Game starts are unioned with the input and counted in event-time order to avoid a range join.
    """
    first_rounds = filter_by_event_type(plays, "round_start").where(
        col("round_number") == 1
    )
    game_starts = materialize(deduplicate_events(first_rounds, "table_id", "event_us"))
    merged = union_all(df.withColumn("is_row", lit(True)), game_starts)
    start_flag = col("is_row").isNull().cast("int")
    numbered = with_running_aggregates(
        merged, ["table_id"], ["event_us", "is_row"], totals={"game_no": start_flag}
    )
    return numbered.where("is_row").drop("is_row")


def select_stakes(bets: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id``, the given columns and the bet amount rounded to cents as ``staked``."""
    return bets.select(
        "event_id", *columns, round_to_cents("bet_amount").alias("staked")
    )


def select_winnings(outcomes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id``, the given columns and the payout rounded to cents as ``won``."""
    return outcomes.select("event_id", *columns, round_to_cents("payout").alias("won"))


def _aggregate_sessions(
    bets: DataFrame, outcomes: DataFrame, plays: DataFrame
) -> DataFrame:
    """Compute ``RESULT_GROUPS`` counts, ``total_staked`` and final ``bankroll`` per player and game."""
    common_columns = ["player_id", "table_id", "event_us", "bankroll_after"]
    events = union_all(
        select_stakes(bets, *common_columns),
        outcomes.select("event_id", *common_columns, "hand_result"),
    )
    result_counts = {
        name: count_if(col("hand_result").isin(*results))
        for name, results in RESULT_GROUPS.items()
    }
    return (
        with_game_no(events, plays)
        .groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(result_counts),
            total("staked").alias("total_staked"),
            latest_event("bankroll_after")["bankroll_after"].alias("bankroll"),
        )
    )


def _net_profit() -> Column:
    return (round_to_cents("bankroll") - col("initial_bankroll")).try_cast(MONEY_TYPE)


def compute_session_stats(
    bets: DataFrame, outcomes: DataFrame, plays: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute hand counts, win rate, total staked and net profit per player and game."""
    total_hands = col("hands_won") + col("hands_lost") + col("hands_pushed")
    bankrolls = players.select("player_id", "initial_bankroll")
    return skew_join(
        _aggregate_sessions(bets, outcomes, plays), bankrolls, "player_id", like=bets
    ).select(
        *SESSION_KEY,
        *RESULT_GROUPS,
        total_hands.alias("total_hands"),
        coalesce_zero(safe_divide(col("hands_won"), total_hands), "double").alias(
            "win_rate"
        ),
        "total_staked",
        _net_profit().alias("net_profit"),
    )


def flag_session_limits(
    bets: DataFrame, outcomes: DataFrame, plays: DataFrame, players: DataFrame
) -> DataFrame:
    """Flag whether each registered player ended each game beyond their stop-loss or win target."""

    def limit_amount(name: str) -> Column:
        return col("initial_bankroll") * coalesce(
            name, lit(SESSION_LIMIT_DEFAULTS[name])
        )

    hit_stop_loss = (_net_profit() < -limit_amount("max_session_loss_pct")).eqNullSafe(
        True
    )
    hit_win_target = (_net_profit() > limit_amount("max_session_win_pct")).eqNullSafe(
        True
    )
    limits = players.select("player_id", "initial_bankroll", *SESSION_LIMIT_DEFAULTS)
    return skew_join(
        _aggregate_sessions(bets, outcomes, plays),
        limits,
        "player_id",
        "inner",
        like=bets,
    ).select(
        *SESSION_KEY,
        _net_profit().alias("net_profit"),
        hit_stop_loss.alias("hit_stop_loss"),
        hit_win_target.alias("hit_win_target"),
        (hit_stop_loss | hit_win_target).alias("should_quit"),
    )


def summarise_games(
    bets: DataFrame,
    outcomes: DataFrame,
    seats: DataFrame,
    plays: DataFrame,
    gaming_tables: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Summarise each game's time range, settings, players, totals, realised edge and alert count."""
    games = materialize(_aggregate_games(bets, outcomes, seats, plays))
    setting_columns = ["num_decks", "penetration", "table_min", "table_max"]
    duration_us = col("last_us") - col("first_us")
    return (
        with_table_settings(games, gaming_tables, *setting_columns)
        .join(_count_alerts_per_game(games, alerts), GAME_KEY, "left")
        .select(
            *GAME_KEY,
            timestamp_micros("first_us").alias("started_at"),
            timestamp_micros("last_us").alias("ended_at"),
            time_bucket_index(duration_us + to_micros(SECOND / 2), SECOND)
            .try_cast("int")
            .alias("duration_seconds"),
            *setting_columns,
            "player_ids",
            "initial_player_count",
            "final_player_count",
            "total_hands",
            "total_shuffles",
            "total_bets_placed",
            "total_payouts",
            coalesce_zero("edge", "decimal(5,4)").alias("house_edge_realized"),
            coalesce_zero("alerts", "bigint").alias("anomalies_detected"),
        )
    )


def _aggregate_games(
    bets: DataFrame, outcomes: DataFrame, seats: DataFrame, plays: DataFrame
) -> DataFrame:
    common_columns = ["table_id", "event_us"]
    is_start = col("event_type") == "round_start"
    shuffled_round = when(col("is_shuffle"), col("round_id")).alias("shuffled_round")
    events = union_all(
        select_stakes(bets, *common_columns, "player_id", shuffled_round),
        select_winnings(outcomes, *common_columns, lit(True).alias("is_outcome")),
        # Seat events and most play events only affect the game's time range, so drop their ids.
        seats.select(common_columns),
        plays.select(
            *common_columns,
            when(is_start, col("event_id")).alias("start_id"),
            when(is_start, array_size("active_player_ids")).alias("listed"),
        ),
    )
    # Pre-aggregate with fixed-width buffers to reduce the row count before the slower collect_set.
    pre_aggregated = (
        with_game_no(events, plays)
        .groupBy(*GAME_KEY, "player_id", "shuffled_round", "start_id", "listed")
        .agg(
            F.min("event_us").alias("first_us"),
            F.max("event_us").alias("last_us"),
            count("is_outcome").alias("hands"),
            F.sum("staked").alias("staked"),
            F.sum("won").alias("won"),
            F.sum(F.abs("won")).alias("moved"),
        )
    )
    round_start = when(
        col("start_id").isNotNull(), struct("first_us", "start_id", "listed")
    )
    amount_type = "decimal(15,2)"
    return pre_aggregated.groupBy(*GAME_KEY).agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        sort_array(collect_set("player_id")).alias("player_ids"),
        F.min(round_start)["listed"].alias("initial_player_count"),
        F.max(round_start)["listed"].alias("final_player_count"),
        F.sum("hands").alias("total_hands"),
        count_distinct("shuffled_round").alias("total_shuffles"),
        total("staked", amount_type).alias("total_bets_placed"),
        total("won", amount_type).alias("total_payouts"),
        divide_and_round(-F.sum("won"), F.sum("moved"), 5, 4).alias("edge"),
    )


def _count_alerts_per_game(games: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count the ``alerts`` raised on each game's bettors within the game's time range."""
    bettors = games.select(
        *GAME_KEY, "first_us", "last_us", explode("player_ids").alias("player_id")
    )
    detected_us = unix_micros("anomaly_detected_at").alias("event_us")
    alert_events = alerts.select("player_id", "anomaly_type", detected_us)
    alert_counts = aggregate_over_intervals(bettors, alert_events, ["player_id"])
    return alert_counts.groupBy(*GAME_KEY).agg(F.sum("matches").alias("alerts"))


def build_round_history(
    plays: DataFrame, bets: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build one row per completed round.

    A ``round_start`` has the previous round's id, so it is matched to its ``round_end`` by event
    order and round number, never by id.
    """
    boundaries = filter_by_event_type(plays, "round_start", "round_end").select(
        "event_id",
        *ROUND_KEY,
        "event_us",
        "round_number",
        (col("event_type") == "round_start").alias("is_start"),
        coalesce(array_size("active_player_ids"), lit(0)).alias("listed"),
    )
    boundary = struct("is_start", "round_number", "event_us", "listed")
    round_ends = with_running_aggregates(
        boundaries,
        ["table_id"],
        ["event_us", "is_start", "event_id"],
        previous={"before": boundary},
    ).where(~col("is_start"))
    previous = col("before")
    round_start = when(
        previous["is_start"] & (previous["round_number"] == col("round_number")),
        previous,
    )

    round_events = union_all(
        select_stakes(bets, *ROUND_KEY, "player_id"),
        select_winnings(outcomes, *ROUND_KEY),
        filter_by_event_type(plays, "card_dealt").select(
            "event_id", *ROUND_KEY, lit(True).alias("is_card")
        ),
    )
    events_by_round = deduplicate_for_grouping(round_events, ROUND_KEY).groupBy(
        *ROUND_KEY
    )
    round_totals = events_by_round.agg(
        count_distinct("player_id").alias("bettors"),
        count("is_card").alias("cards"),
        F.sum("staked").alias("staked"),
        F.sum("won").alias("won"),
    )
    return skew_join(
        round_ends,
        round_totals,
        ROUND_KEY,
        like=filter_by_event_type(plays, "round_end"),
    ).select(
        "event_id",
        *ROUND_KEY,
        "round_number",
        timestamp_micros(round_start["event_us"]).alias("started_at"),
        timestamp_micros("event_us").alias("ended_at"),
        round_start["listed"].alias("listed_players"),
        coalesce_zero("bettors", "bigint").alias("bettors"),
        coalesce_zero("cards", "bigint").alias("cards"),
        coalesce_zero("staked").alias("total_staked"),
        coalesce_zero("won").alias("total_payout"),
    )
