"""Business rules: alert types, detector thresholds and house defaults."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

CARD_COUNTING = "CARD_COUNTING"
HIGH_BET_SPREAD = "HIGH_BET_SPREAD"
WONGING_ENTRY = "WONGING_ENTRY_ANOMALY"
ANOMALY_TYPES = (CARD_COUNTING, HIGH_BET_SPREAD, WONGING_ENTRY)

# Alert table columns that hold each detector's score.
METRIC_COLUMNS = {
    CARD_COUNTING: ("count_corr",),
    HIGH_BET_SPREAD: ("bet_spread", "z_score"),
    WONGING_ENTRY: ("wonging_score",),
}

# Ground-truth roles for which an alert of each type counts as a true positive.
EXPECTED_ROLES = {
    CARD_COUNTING: ("advantage", "back_counter", "spotter", "big_player"),
    HIGH_BET_SPREAD: ("advantage", "back_counter"),
    WONGING_ENTRY: ("advantage", "big_player", "back_counter"),
}

CASUAL_ROLE = "casual"
UNKNOWN_ROLE = "unknown"
PLAYER_ROLES = (CASUAL_ROLE, "advantage", "spotter", "back_counter", "big_player")

DEALER_ID = "HOUSE"
HIGH_CONFIDENCE = Decimal("0.80")
ALLOWED_LATENESS = timedelta(seconds=5)

# Blackjack approximations: player edge is zero at a true count of 1 and rises by this fraction of
# the stake per additional point. A hand's variance is this multiple of the squared stake.
EDGE_PER_COUNT = 0.005
HAND_VARIANCE = 1.3

# Defaults for gaming table and player settings missing from the roster.
TABLE_DEFAULTS = {
    "table_min": Decimal("25.00"),
    "table_max": Decimal("5000.00"),
    "num_decks": 6,
    "penetration": Decimal("0.65"),
}
SESSION_LIMIT_DEFAULTS = {
    "max_session_loss_pct": Decimal("0.50"),
    "max_session_win_pct": Decimal("1.00"),
}


@dataclass(frozen=True)
class DetectorRules:
    """Alert thresholds and confidence scaling for each detector."""

    counting_min_hands: int = 20
    counting_threshold: float = 0.5
    counting_confidence_span: float = 0.3
    spread_min_hands: int = 5
    spread_threshold: float = 8.0
    spread_full_confidence: float = 20.0
    favourable_count: float = 1.0
    wonging_full_confidence: float = 2.0


@dataclass(frozen=True)
class TeamRules:
    """Flagging criteria, schedule and shared-round thresholds for team detection."""

    flagging_types: tuple[str, ...] = (CARD_COUNTING, WONGING_ENTRY)
    lookback: timedelta = timedelta(hours=2)
    run_interval: timedelta = timedelta(minutes=30)
    min_shared_rounds: int = 10
    full_correlation_rounds: int = 50


DETECTOR_RULES = DetectorRules()
TEAM_RULES = TeamRules()
