"""Explicit schemas for the input tables. Readers never rely on schema inference.

A ``Layout`` is an ordered mapping of column names to Spark SQL type names.
"""

from collections.abc import Mapping

Layout = Mapping[str, str]


def to_ddl(layout: Layout) -> str:
    """Convert a layout to a DDL schema string for Spark readers and ``createDataFrame``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in layout.items())


# Key columns for a round, a player at a gaming table, a player in a round, and a player pair.
ROUND_KEY = ["table_id", "round_id"]
PLAYER_TABLE_KEY = ["player_id", "table_id"]
PLAYER_ROUND_KEY = ["player_id", *ROUND_KEY]
PLAYER_PAIR_KEY = ["player_id_1", "player_id_2"]

# Superset of the fields across all event types. event_us is epoch microseconds.
EVENT_FIELDS = {
    "event_id": "string",
    "event_us": "bigint",
    "table_id": "string",
    "round_id": "string",
    "event_type": "string",
    "player_id": "string",
    "team_id": "string",
    "bet_amount": "double",
    "bankroll_after": "double",
    "true_count": "double",
    "cards_remaining": "bigint",
    "is_shuffle": "boolean",
    "hand_result": "string",
    "payout": "double",
    "player_hand_value": "int",
    "dealer_upcard_value": "int",
    "player_action": "string",
    "recipient_type": "string",
    "recipient_id": "string",
    "hand_index": "int",
    "card_rank": "string",
    "card_suit": "string",
    "hand_value_after": "int",
    "is_hidden": "boolean",
    "round_number": "int",
    "active_player_ids": "array<string>",
}


def _build_event_layout(extra_fields: str) -> Layout:
    names = [
        "event_id",
        "event_us",
        "table_id",
        "round_id",
        "event_type",
        *extra_fields.split(),
    ]
    return {name: EVENT_FIELDS[name] for name in names} | {"arrived_at": "timestamp"}


EVENT_TABLES = {
    "bet_events": _build_event_layout(
        "player_id team_id bet_amount bankroll_after true_count cards_remaining is_shuffle"
    ),
    "outcome_events": _build_event_layout(
        "player_id hand_result payout player_hand_value dealer_upcard_value bankroll_after"
    ),
    "seat_events": _build_event_layout("player_id team_id true_count cards_remaining"),
    "play_events": _build_event_layout(
        "player_id team_id true_count cards_remaining player_action player_hand_value "
        "dealer_upcard_value recipient_type recipient_id hand_index card_rank card_suit "
        "hand_value_after is_hidden round_number active_player_ids"
    ),
}

# Source broker topic for each event table.
TABLE_TOPICS = {
    "bet_events": "bet_events",
    "outcome_events": "outcome_events",
    "seat_events": "seat_events",
    "play_events": "blackjack",
}

WIRE_MESSAGES = {
    "topic": "string",
    "partition_no": "int",
    "msg_offset": "bigint",
    "arrived_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
MESSAGE_KEY = ("topic", "partition_no", "msg_offset")

WIRE_SCHEMAS = {
    "schema_id": "bigint",
    "subject": "string",
    "schema_version": "int",
    "schema_text": "string",
}

# Fields of each roster load file, in file order.
PLAYER_FIELDS = {
    "player_id": "string",
    "player_role": "string",
    "team_id": "string",
    "bankroll": "decimal(12,2)",
    "initial_bankroll": "decimal(12,2)",
    "player_name": "string",
    "team_name": "string",
    "skill": "decimal(3,2)",
    "counting": "decimal(3,2)",
    "kelly_unit": "decimal(5,4)",
    "bet_spread": "string",
    "entry_tc": "decimal(4,2)",
    "exit_tc": "decimal(4,2)",
    "max_session_loss_pct": "decimal(3,2)",
    "max_session_win_pct": "decimal(3,2)",
}
GAMING_TABLE_FIELDS = {
    "table_id": "string",
    "table_min": "decimal(10,2)",
    "table_max": "decimal(10,2)",
    "num_decks": "int",
    "penetration": "decimal(3,2)",
}

PLAYERS = PLAYER_FIELDS | {"created_at": "timestamp", "updated_at": "timestamp"}
GAMING_TABLES = GAMING_TABLE_FIELDS | {"created_at": "timestamp"}
ROSTER_LINES = {"line_id": "bigint", "target_table": "string", "line_text": "string"}

ANOMALIES = {
    "player_id": "string",
    "anomaly_type": "string",
    "anomaly_detected_at": "timestamp",
    "anomaly_confidence": "decimal(3,2)",
    "bet_spread": "decimal(8,2)",
    "z_score": "decimal(8,4)",
    "bet_change_rate": "decimal(5,4)",
    "wonging_score": "decimal(6,2)",
    "count_corr": "decimal(8,4)",
    "team_correlation": "decimal(3,2)",
    "created_at": "timestamp",
}

TEAMS = {
    "detected_team_id": "string",
    "member_count": "int",
    "team_correlation": "decimal(3,2)",
    "team_detection_accuracy": "decimal(5,4)",
    "actual_team_ids": "array<string>",
    "actual_team_names": "array<string>",
    "detected_at": "timestamp",
    "team_name": "string",
    "player_ids": "array<string>",
}

INPUT_TABLES = EVENT_TABLES | {
    "wire_messages": WIRE_MESSAGES,
    "wire_schemas": WIRE_SCHEMAS,
    "players": PLAYERS,
    "gaming_tables": GAMING_TABLES,
    "roster_lines": ROSTER_LINES,
    "stored_anomalies": ANOMALIES,
    "stored_teams": TEAMS,
}
