"""Compute hand totals from dealt cards and audit logged results against them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from pitlens.functions.cards import BLACKJACK, hand_total, is_soft, points
from pitlens.operators.relational import alias_columns, filter_by_event_type
from pitlens.operators.skew import deduplicate_for_grouping, skew_join
from pitlens.rules import DEALER_ID
from pitlens.schemas import PLAYER_ROUND_KEY, ROUND_KEY
from pitlens.storage import materialize

_RECIPIENT_KEY = [*ROUND_KEY, "recipient_id"]
_HAND_KEY = [*_RECIPIENT_KEY, "hand_index"]


def _get_hand_cards(play_events: DataFrame) -> DataFrame:
    cards = filter_by_event_type(play_events, "card_dealt").dropna(subset=_HAND_KEY)
    return deduplicate_for_grouping(
        cards.select("event_id", *_HAND_KEY, "card_rank"), ROUND_KEY
    )


def _hand_value_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for a hand's card count, total and soft flag."""
    rank = col("card_rank")
    hard_total = F.sum(points(rank))
    ace_count = count_if(rank == "ACE")
    return {
        "cards": count("*"),
        "total": hand_total(hard_total, ace_count),
        "is_soft": is_soft(hard_total, ace_count),
    }


def compute_hand_totals(play_events: DataFrame) -> DataFrame:
    """Return one row per dealt hand. Cards count towards their logged hand, even after a split."""
    has_two_cards = col("cards") == 2
    has_same_rank = (count("card_rank") == 2) & (
        F.min("card_rank") == F.max("card_rank")
    )
    hands = (
        _get_hand_cards(play_events)
        .groupBy(*_HAND_KEY)
        .agg(*alias_columns(_hand_value_aggregates()), has_same_rank.alias("one_rank"))
    )
    hand_count = count("*").over(Window.partitionBy(*_RECIPIENT_KEY))
    is_split = col("is_split")
    return hands.withColumn("is_split", hand_count > 1).select(
        *_HAND_KEY,
        "cards",
        "total",
        "is_soft",
        (col("total") > BLACKJACK).alias("is_bust"),
        (has_two_cards & col("one_rank")).alias("is_pair"),
        is_split,
        (has_two_cards & (col("total") == BLACKJACK) & ~is_split).alias("is_natural"),
    )


def audit_settlements(outcomes: DataFrame, play_events: DataFrame) -> DataFrame:
    """Return the outcomes whose logged result does not match the dealt cards.

    Surrenders and split hands are not checked: an outcome does not identify which hand it settles.
    """
    is_unsplit = F.min("hand_index") == F.max("hand_index")
    hands = materialize(
        _get_hand_cards(play_events)
        .groupBy(*_RECIPIENT_KEY)
        .agg(*alias_columns(_hand_value_aggregates()), is_unsplit.alias("is_unsplit"))
        .where(col("is_unsplit") & (col("cards") >= 2))
        .select(
            *_RECIPIENT_KEY,
            "total",
            ((col("cards") == 2) & (col("total") == BLACKJACK)).alias("is_natural"),
        )
    )
    player_hands = hands.toDF(*ROUND_KEY, "player_id", "player_total", "player_natural")
    dealer_hands = hands.where(col("recipient_id") == DEALER_ID).drop("recipient_id")
    dealer_hands = dealer_hands.toDF(*ROUND_KEY, "dealer_total", "dealer_natural")

    non_surrendered = outcomes.where(col("hand_result") != "surrender")
    settlements = non_surrendered.select(
        "event_id", *ROUND_KEY, "player_id", "hand_result", "payout"
    )
    player_total = col("player_total")
    dealer_total = col("dealer_total")
    expected_result = (
        when(col("player_natural") & col("dealer_natural"), "push")
        .when(col("player_natural"), "blackjack")
        .when(col("dealer_natural"), "loss")
        .when(player_total > BLACKJACK, "bust")
        .when((dealer_total > BLACKJACK) | (dealer_total < player_total), "win")
        .when(dealer_total > player_total, "loss")
        .otherwise("push")
    )
    with_player_hands = skew_join(
        settlements, player_hands, PLAYER_ROUND_KEY, "inner", like=outcomes
    )
    return (
        skew_join(with_player_hands, dealer_hands, ROUND_KEY, "inner", like=outcomes)
        .withColumn("expected_result", expected_result)
        .where(col("hand_result") != col("expected_result"))
        .select(
            "event_id",
            *ROUND_KEY,
            "player_id",
            "hand_result",
            "expected_result",
            "player_total",
            "dealer_total",
            "payout",
        )
        .distinct()
    )
