"""Behavioural model features. None is derived from roster columns, team ids or id formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from pitlens.functions.stats import correlation
from pitlens.operators.betting import MIN_PROFILE_BETS
from pitlens.operators.coplay import (
    find_frequent_pairs,
    get_round_players,
    join_player_columns,
)
from pitlens.operators.detectors import compute_bet_window_stats, window_verdicts
from pitlens.operators.relational import (
    deduplicate_events,
    alias_columns,
    filter_by_event_type,
    union_all,
)
from pitlens.operators.windows import group_by_pane, group_by_window
from pitlens.rules import DETECTOR_RULES
from pitlens.schemas import PLAYER_PAIR_KEY, PLAYER_TABLE_KEY
from pitlens.storage import materialize

WINDOW_FEATURES = (
    "count_following",
    "stake_peak",
    "stake_level",
    "pace",
    "winnings",
    "favourable_entries",
)


def _log_magnitude(value: Column) -> Column:
    return log1p(F.abs(value))


def build_player_features(bets: DataFrame, seats: DataFrame) -> DataFrame:
    """Build betting and table-entry features for each bettor, along with their number of ``bets``.

    Table minimums differ, so stake features are computed per gaming table first and then averaged,
    weighted by the number of bets.
    """
    stake = col("bet_amount")
    true_count = col("true_count")
    is_favourable = true_count >= DETECTOR_RULES.favourable_count
    log_stake = when(stake > 0, log(stake))
    table_aggs = {
        "count_corr": correlation("bet_amount", "true_count"),
        "variation": try_divide(stddev_pop(stake), avg(F.abs(stake))),
        "log_stake": avg(log_stake),
        "log_stake_deviation": stddev_pop(log_stake),
        "log_spread": F.max(log_stake) - F.min(log_stake),
        "log_units": avg(log_stake) - F.min(log_stake),
        "favourable_lift": (
            avg(when(is_favourable, log_stake)) - avg(when(~is_favourable, log_stake))
        ),
        "unfavourable_deviation": stddev_pop(when(true_count < 0, log_stake)),
        "is_flat": (F.max(log_stake) == F.min(log_stake)).cast("double"),
        "mean_count": avg(true_count),
        "negative_share": avg((true_count < 0).cast("double")),
    }
    bet_features = (
        deduplicate_events(bets, *PLAYER_TABLE_KEY, "bet_amount", "true_count")
        .groupBy(*PLAYER_TABLE_KEY)
        .agg(count("*").alias("bets"), *alias_columns(table_aggs))
        .fillna(0.0)
        .groupBy("player_id")
        .agg(
            F.sum("bets").alias("bets"),
            log(count("*")).alias("log_tables"),
            *(expr(f"sum({name} * bets) / sum(bets) AS {name}") for name in table_aggs),
        )
    )
    entry_features = (
        deduplicate_events(seats, "player_id", "true_count")
        .groupBy("player_id")
        .agg(
            lit(1.0).alias("has_entries"),
            log1p(count_if(is_favourable)).alias("log_favourable_entries"),
            avg(true_count).alias("mean_entry_count"),
        )
    )
    return bet_features.join(entry_features, "player_id", "left").fillna(0.0)


def filter_regular_bettors(player_features: DataFrame) -> DataFrame:
    """Filter the output of ``build_player_features`` to players with enough bets to profile."""
    return player_features.where(col("bets") >= MIN_PROFILE_BETS).drop("bets")


def with_play_features(player_features: DataFrame, plays: DataFrame) -> DataFrame:
    """Add features for each player's playing decisions and table exits."""
    action, hand, upcard = (
        col(name)
        for name in ("player_action", "player_hand_value", "dealer_upcard_value")
    )
    dealer_is_weak = upcard.between(2, 6)
    action_indicators = {
        "double_share": action == "DOUBLE",
        "surrender_share": action == "SURRENDER",
        "timid_stand_share": when(
            hand.between(12, 16) & ~dealer_is_weak, action == "STAND"
        ),
        "reckless_hit_share": when((hand >= 13) & dealer_is_weak, action == "HIT"),
        "low_stand_share": when(hand <= 11, action == "STAND"),
    }
    play_events = deduplicate_events(
        filter_by_event_type(plays, "action", "unseat"),
        "player_id",
        "event_type",
        action,
        hand,
        upcard,
    )
    play_features = play_events.groupBy("player_id").agg(
        log1p(count_if(col("event_type") == "unseat")).alias("log_exits"),
        *(
            avg(indicator.cast("double")).alias(name)
            for name, indicator in action_indicators.items()
        ),
    )
    return player_features.join(play_features, "player_id", "left").fillna(0.0)


def build_pair_features(bets: DataFrame, seats: DataFrame) -> DataFrame:
    """Build co-occurrence and player behaviour features for each frequent pair.

    All features are symmetric in the two players, so id ordering cannot leak into the model.
    """
    feature_cols = [
        "count_corr",
        "log_spread",
        "unfavourable_deviation",
        "mean_count",
        "has_entries",
    ]
    player_features = build_player_features(bets, seats).select(
        "player_id", "bets", "log_tables", *feature_cols
    )
    frequent_pairs = materialize(
        find_frequent_pairs(materialize(get_round_players(bets)))
    )
    pairs = join_player_columns(frequent_pairs, materialize(player_features))

    def get_pair_cols(name: str) -> tuple[Column, Column]:
        return col(f"{name}_1"), col(f"{name}_2")

    shared_rounds = col("shared_rounds")
    shared_tables = col("shared_tables")
    features = {
        "log_shared_rounds": log(shared_rounds),
        "log_shared_tables": log(shared_tables),
        "round_share_low": shared_rounds / greatest(*get_pair_cols("bets")),
        "round_share_high": shared_rounds / least(*get_pair_cols("bets")),
        "table_share_low": shared_tables / exp(greatest(*get_pair_cols("log_tables"))),
        "table_share_high": shared_tables / exp(least(*get_pair_cols("log_tables"))),
    }
    for name in feature_cols:
        features |= {
            f"{name}_low": least(*get_pair_cols(name)),
            f"{name}_high": greatest(*get_pair_cols(name)),
        }
    return pairs.select(*PLAYER_PAIR_KEY, *alias_columns(features))


def build_window_features(
    bets: DataFrame, seats: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute ``hand_count`` and ``WINDOW_FEATURES`` per player, gaming table and ``window_end``.

    ``caught_by_rules`` is true if any of the three rule-based detectors flags the window.
    """
    base_cols = [*PLAYER_TABLE_KEY, "event_us"]
    bet_stats = compute_bet_window_stats(
        deduplicate_events(bets, *base_cols, "bet_amount", "true_count", "is_shuffle")
    )
    favourable_seats = seats.where(col("true_count") >= DETECTOR_RULES.favourable_count)
    payouts_and_entries = union_all(
        deduplicate_events(outcomes, *base_cols, "payout"),
        deduplicate_events(favourable_seats, *base_cols, lit(1).alias("entries")),
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("payout", "entries")]
    window_totals = group_by_window(
        group_by_pane(payouts_and_entries, *PLAYER_TABLE_KEY).agg(*sum_aggs),
        *PLAYER_TABLE_KEY,
    ).agg(*sum_aggs)

    hand_count = col("hand_count")
    mean_bet = col("mean_bet")
    # Scale correlation and winnings by their standard error so short windows don't look anomalous.
    # Clip both at zero: losing, or betting against the count, is not a risk to the house.
    features = {
        "count_following": greatest("count_corr", lit(0.0)) * sqrt(hand_count),
        "stake_peak": _log_magnitude(try_divide(col("max_bet") - mean_bet, mean_bet)),
        "stake_level": _log_magnitude(mean_bet),
        "pace": log(hand_count),
        "winnings": try_divide(
            greatest("payout", lit(0.0)), mean_bet * sqrt(hand_count)
        ),
        "favourable_entries": log1p("entries"),
    }
    join_key = [*PLAYER_TABLE_KEY, "window_end"]
    is_flagged = (
        coalesce(*window_verdicts().values()).isNotNull() | col("entries").isNotNull()
    )
    return (
        bet_stats.join(
            window_totals.withColumn("window_end", col("window.end")), join_key, "left"
        )
        .select(
            *join_key,
            hand_count,
            is_flagged.alias("caught_by_rules"),
            *alias_columns(features),
        )
        .fillna(0.0)
    )
