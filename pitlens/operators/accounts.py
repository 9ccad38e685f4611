"""House profit and loss, bet settlement and bankroll reconciliation."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    sqrt,
    struct,
    timestamp_micros,
    when,
)

from pitlens.functions.money import (
    MONEY_TYPE,
    round_to_cents,
    coalesce_zero,
    safe_divide,
    total,
)
from pitlens.functions.time import to_micros
from pitlens.operators.games import SESSION_KEY, select_winnings, with_game_no
from pitlens.operators.ordered import with_running_aggregates, aggregate_over_intervals
from pitlens.operators.relational import alias_columns
from pitlens.operators.skew import deduplicate_for_grouping, skew_join
from pitlens.rules import EDGE_PER_COUNT, HAND_VARIANCE
from pitlens.schemas import PLAYER_ROUND_KEY, ROUND_KEY
from pitlens.storage import materialize


def house_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the house's profit and loss.

    Expects deduplicated outcomes with the payout, rounded to cents, in ``won``.
    """
    payout = col("won")
    return {
        "hands_played": count("*"),
        "dealer_wins": total(when(payout < 0, -payout)),
        "dealer_losses": total(when(payout > 0, payout)),
        "house_profit": total(-payout),
    }


def house_pnl(outcomes: DataFrame) -> DataFrame:
    """Compute the house's wins, losses, profit and edge per gaming table."""
    is_blackjack = (col("hand_result") == "blackjack").alias("is_blackjack")
    edge_pct = safe_divide(
        col("house_profit") * 100, col("dealer_wins") + col("dealer_losses")
    )
    return (
        select_winnings(outcomes, "table_id", is_blackjack)
        .distinct()
        .groupBy("table_id")
        .agg(
            *alias_columns(house_aggregates()),
            count_if("is_blackjack").alias("blackjacks_dealt"),
        )
        .select(
            "table_id",
            "dealer_wins",
            "dealer_losses",
            "hands_played",
            "blackjacks_dealt",
            "house_profit",
            coalesce_zero(edge_pct, "double").alias("house_edge_pct"),
        )
    )


def aggregate_round_winnings(outcomes: DataFrame) -> DataFrame:
    """Count distinct ``outcomes`` and sum the amount ``won`` per player and round."""
    grouped_outcomes = deduplicate_for_grouping(
        select_winnings(outcomes, *PLAYER_ROUND_KEY), PLAYER_ROUND_KEY
    ).groupBy(*PLAYER_ROUND_KEY)
    return grouped_outcomes.agg(count("*").alias("outcomes"), F.sum("won").alias("won"))


def compute_theoretical_win(bets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compare each player's actual winnings with those expected from their stakes and true counts.

    ``advantage_pct`` is the player's stake-weighted edge, and ``luck_z`` is the z-score of actual
    against expected winnings. Only a player's first bet in each round is used.
    """
    first_bet = F.min(struct("event_us", "event_id", "bet_amount", "true_count")).alias(
        "first"
    )
    player_rounds = (
        bets.groupBy(*PLAYER_ROUND_KEY)
        .agg(first_bet)
        .join(aggregate_round_winnings(outcomes), PLAYER_ROUND_KEY, "left")
    )
    rounded_stake = round_to_cents("first.bet_amount")
    stake = rounded_stake.cast("double")
    edge = EDGE_PER_COUNT * (col("first.true_count") - 1)
    expected_win = F.sum(stake * edge)
    win_stddev = sqrt(F.sum(HAND_VARIANCE * stake * stake))
    return player_rounds.groupBy("player_id").agg(
        count("*").alias("plays"),
        count_if(col("outcomes").isNull()).alias("unsettled"),
        total(rounded_stake).alias("total_staked"),
        total("won").alias("actual_win"),
        expected_win.alias("expected_win"),
        safe_divide(expected_win * 100, total(rounded_stake)).alias("advantage_pct"),
        safe_divide(total("won") - expected_win, win_stddev).alias("luck_z"),
    )


def join_bets_to_outcomes(
    bets: DataFrame, outcomes: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Return one row per bet with its matching outcomes aggregated.

    Outcomes match on player and round and must occur within ``max_delay`` after the bet.
    """
    bet_intervals = bets.select(
        "event_id",
        *PLAYER_ROUND_KEY,
        "bet_amount",
        col("event_us").alias("first_us"),
        (col("event_us") + to_micros(max_delay)).alias("last_us"),
    )
    return aggregate_over_intervals(
        bet_intervals,
        select_winnings(outcomes, *PLAYER_ROUND_KEY, "event_us"),
        PLAYER_ROUND_KEY,
        ["won"],
    ).select(
        "event_id",
        *PLAYER_ROUND_KEY,
        timestamp_micros("first_us").alias("bet_at"),
        "bet_amount",
        col("matches").alias("outcomes"),
        when(col("matches") > 0, col("won")).try_cast(MONEY_TYPE).alias("net_payout"),
        timestamp_micros("last_match_us").alias("settled_at"),
    )


def find_bankroll_discrepancies(
    bets: DataFrame,
    outcomes: DataFrame,
    plays: DataFrame,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Find bets whose subsequent bankroll change does not reconcile with the logged outcomes."""
    opening_balance = (
        round_to_cents("bankroll_after") + round_to_cents("bet_amount")
    ).alias("opening")
    bet_balances = bets.select(
        "event_id", "player_id", *ROUND_KEY, "event_us", opening_balance
    )
    bets_with_previous = with_running_aggregates(
        materialize(with_game_no(bet_balances, plays)),
        SESSION_KEY,
        ["event_us", "event_id"],
        previous={"bet": struct("event_id", "round_id", "opening")},
    )
    balance_changes = bets_with_previous.where(col("bet").isNotNull()).select(
        "player_id", "table_id", "bet.*", col("opening").alias("actual")
    )
    expected_balance = col("opening") + coalesce_zero("won")
    discrepancy = col("actual") - expected_balance
    return (
        skew_join(
            balance_changes,
            aggregate_round_winnings(outcomes),
            ["player_id", *ROUND_KEY],
            like=bets,
        )
        .where(F.abs(discrepancy) > tolerance)
        .select(
            "event_id",
            "player_id",
            *ROUND_KEY,
            coalesce_zero("outcomes", "bigint").alias("outcomes"),
            expected_balance.try_cast(MONEY_TYPE).alias("expected_bankroll"),
            col("actual").try_cast(MONEY_TYPE).alias("actual_bankroll"),
            discrepancy.try_cast(MONEY_TYPE).alias("gap"),
        )
    )
