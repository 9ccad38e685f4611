"""Builders for input rows. All players, tables and amounts are made up for the tests."""

import uuid
from datetime import timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pitlens.functions.time import from_epoch_micros, to_micros
from pitlens.plans.defaults import AS_OF
from pitlens.schemas import INPUT_TABLES

# Test times are offsets in seconds from START, one hour before the jobs' default as-of time.
START = AS_OF - timedelta(hours=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

_event_id_counter = count()


def at(seconds: float) -> int:
    """Convert an offset in seconds from ``START`` to epoch microseconds."""
    return to_micros(START + timedelta(seconds=seconds))


def make_event(event_type: str, seconds: float = 0, **fields) -> dict:
    return {
        "event_id": f"e{next(_event_id_counter):07d}",
        "event_us": at(seconds),
        "table_id": "T1",
        "round_id": f"r{seconds}",
        "event_type": event_type,
        "arrived_at": from_epoch_micros(at(seconds)),
    } | fields


def make_bet(
    player: str, seconds: float, amount: float = 25.0, count: float = 0.0, **fields
) -> dict:
    defaults = {"bankroll_after": 1000.0, "cards_remaining": 200, "is_shuffle": False}
    return make_event(
        "bet",
        seconds,
        player_id=player,
        bet_amount=amount,
        true_count=count,
        **defaults | fields,
    )


def make_outcome(
    player: str, seconds: float, payout: float = 25.0, result: str = "win", **fields
) -> dict:
    defaults = {
        "player_id": player,
        "payout": payout,
        "hand_result": result,
        "bankroll_after": 1000.0,
    }
    return make_event("outcome", seconds, **defaults | fields)


def make_seat(player: str, seconds: float, count: float, **fields) -> dict:
    return make_event(
        "seat",
        seconds,
        player_id=player,
        true_count=count,
        cards_remaining=200,
        **fields,
    )


def make_card(
    rank: str | None, seconds: float, remaining: int | None = 200, **fields
) -> dict:
    defaults = {
        "card_rank": rank,
        "cards_remaining": remaining,
        "recipient_id": "A",
        "hand_index": 0,
    }
    return make_event("card_dealt", seconds, **defaults | fields)


def make_action(action: str, seconds: float, hand_total: int | None, **fields) -> dict:
    defaults = {
        "player_id": "A",
        "player_hand_value": hand_total,
        "dealer_upcard_value": 6,
    }
    return make_event("action", seconds, player_action=action, **defaults | fields)


def alert(
    player: str, seconds: float = 0, kind: str = "CARD_COUNTING", **fields
) -> dict:
    return {
        "player_id": player,
        "anomaly_type": kind,
        "anomaly_detected_at": from_epoch_micros(at(seconds)),
        "anomaly_confidence": "0.90",
    } | fields


def player(player_id: str, role: str = "casual", **fields) -> dict:
    return {
        "player_id": player_id,
        "player_role": role,
        "bankroll": "1000",
        "initial_bankroll": "1000",
        "skill": "1",
        "counting": "0",
        "kelly_unit": "0",
        "bet_spread": "{}",
        "max_session_loss_pct": "0.5",
        "max_session_win_pct": "1",
    } | fields


def make_shared_round_bets(
    players: str | list[str], num_rounds: int, first: int = 0, **fields
) -> list[dict]:
    """Build one bet per player per round, with rounds one second apart."""
    return [
        make_bet(player_id, second, **fields)
        for second in range(first, first + num_rounds)
        for player_id in players
    ]


def write_tables(folder: Path | str, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table and create other missing input tables as empty."""
    for name, schema in INPUT_TABLES.items():
        path = Path(folder, f"{name}.parquet")
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = tables.get(name, [])
            columns = {
                c: _to_arrow_array([row.get(c) for row in rows], sql_type)
                for c, sql_type in schema.items()
            }
            # Write and then rename atomically so a running stream never reads a partial file.
            temp_path = path / ".draft"
            pq.write_table(pa.table(columns), temp_path)
            temp_path.rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def _to_arrow_array(values: list, sql_type: str) -> pa.Array:
    if sql_type in _ARROW_TYPES:
        return pa.array(values, _ARROW_TYPES[sql_type])
    precision, scale = map(int, sql_type.removeprefix("decimal").strip("()").split(","))
    decimals = [None if value is None else Decimal(value) for value in values]
    return pa.array(decimals, pa.decimal128(precision, scale))
