"""The human-readable game feed: a label and a text summary for each event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    unix_micros,
    upper,
    when,
)

from pitlens.functions.money import round_to_cents
from pitlens.functions.text import (
    format_one_decimal,
    format_no_decimals,
    concat_text,
    case_when,
)
from pitlens.functions.time import event_time
from pitlens.operators.relational import filter_by_event_type

# These make up most of the traffic, so they appear in the hand history instead of the live feed.
HIGH_VOLUME_TYPES = ("card_dealt", "action")

# Display labels for event types and symbols for card suits.
EVENT_LABELS = {
    "bet": "BET",
    "card_dealt": "CARD",
    "action": "ACTION",
    "outcome": "OUTCOME",
    "round_start": "ROUND START",
    "round_end": "ROUND END",
    "seat": "WONGED IN",
    "unseat": "WONGED OUT",
}
SUIT_SYMBOLS = {"CLUBS": "♣", "DIAMONDS": "♦", "HEARTS": "♥", "SPADES": "♠"}

# Event fields required to render the live feed.
FEED_FIELDS = (
    "event_id event_us table_id round_id event_type player_id bet_amount bankroll_after true_count "
    "hand_result payout player_hand_value dealer_upcard_value round_number active_player_ids"
).split()


def filter_feed_events(events: DataFrame) -> DataFrame:
    """Return the events shown in the live feed, excluding high-volume types."""
    return events.where(~col("event_type").isin(*HIGH_VOLUME_TYPES))


def render_feed(events: DataFrame) -> DataFrame:
    """Render batch or streaming events as feed rows.

    Duplicates are kept. Deduplicate after rendering: grouping raw events would turn -0.0 into 0.0.
    """
    event_type = col("event_type")
    bankroll = when(event_type == "bet", round_to_cents("bankroll_after"))
    return filter_feed_events(events).select(
        "event_id",
        event_time().alias("event_time"),
        "table_id",
        "round_id",
        case_when(event_type, EVENT_LABELS, upper(event_type)).alias("event_type"),
        "player_id",
        case_when(event_type, _build_summaries(), "").alias("summary"),
        bankroll.alias("bankroll_after"),
    )


def _build_summaries() -> dict[str, Column]:
    """Build the summary expression for each event type. The double spaces are part of the format."""
    stake, bankroll, payout = (
        col(name) for name in ("bet_amount", "bankroll_after", "payout")
    )
    hand_value = col("player_hand_value")
    dealer_upcard = col("dealer_upcard_value")
    hand_details = concat_text(
        "  (hand: ", hand_value, " vs dealer: ", dealer_upcard, ")"
    )
    round_number = col("round_number")
    player_count = coalesce(array_size("active_player_ids"), lit(0))
    true_count = format_one_decimal(col("true_count"))
    return {
        "bet": concat_text(
            "Bet $",
            format_no_decimals(stake),
            "  (bankroll: $",
            format_no_decimals(bankroll),
            ")",
        ),
        "outcome": concat_text(
            upper("hand_result"),
            when(payout >= 0, "  +$").otherwise("  $"),
            format_no_decimals(payout),
            when((hand_value != 0) & (dealer_upcard != 0), hand_details).otherwise(""),
        ),
        "round_start": concat_text(
            "Round ", round_number, " started  (", player_count, " players)"
        ),
        "round_end": concat_text("Round ", round_number, " ended"),
        "seat": concat_text("Wonged in  (true count: ", true_count, ")"),
        "unseat": concat_text("Wonged out  (true count: ", true_count, ")"),
    }


def build_hand_history(plays: DataFrame) -> DataFrame:
    """Build deduplicated feed rows for the card and action events excluded from the live feed."""

    def format_field(name: str) -> Column:
        return coalesce(col(name).cast("string"), lit("?"))

    card_summary = concat_text(
        format_field("card_rank"),
        case_when(col("card_suit"), SUIT_SYMBOLS, "?"),
        when(col("is_hidden"), " [hole]").otherwise(""),
        "  →  hand: ",
        format_field("hand_value_after"),
    )
    hand_value = format_field("player_hand_value")
    dealer_upcard = format_field("dealer_upcard_value")
    action_summary = concat_text(
        format_field("player_action"),
        "  (hand: ",
        hand_value,
        "  vs dealer: ",
        dealer_upcard,
        ")",
    )
    is_card = col("event_type") == "card_dealt"
    history = filter_by_event_type(plays, *HIGH_VOLUME_TYPES).select(
        "event_id",
        event_time().alias("event_time"),
        "table_id",
        "round_id",
        case_when(col("event_type"), EVENT_LABELS).alias("event_type"),
        when(is_card, col("recipient_id"))
        .otherwise(col("player_id"))
        .alias("player_id"),
        when(is_card, card_summary).otherwise(action_summary).alias("summary"),
    )
    return history.distinct()


def as_events(feed: DataFrame) -> DataFrame:
    """Add the ``event_us`` column that event operators expect to the feed rows."""
    return feed.withColumn("event_us", unix_micros("event_time"))


def extract_feed_bets(feed: DataFrame) -> DataFrame:
    """Return the feed's bet rows as events."""
    return as_events(filter_by_event_type(feed, EVENT_LABELS["bet"]))
