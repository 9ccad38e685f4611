"""Streaming jobs for casino floor financials and activity. Each writes finalized rows once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    session_window,
    timestamp_micros,
    try_divide,
    when,
)

from pitlens.functions.money import MONEY_TYPE, round_to_cents, total
from pitlens.functions.stats import distinct_sketch
from pitlens.functions.time import TimeRange, format_interval
from pitlens.operators.accounts import house_aggregates, join_bets_to_outcomes
from pitlens.operators.relational import alias_columns, get_time_range, union_all
from pitlens.operators.windows import PANE, group_by_pane, group_by_window
from pitlens.sinks.table import TableSpec
from pitlens.sinks.warehouse import Warehouse
from pitlens.streaming.job import Inputs, StreamJob, deduplicate_stream

HOUSE_PNL = TableSpec(
    "house_pnl",
    {
        "table_id": "string",
        "window_end": "timestamp",
        "hands_played": "bigint",
        "dealer_wins": MONEY_TYPE,
        "dealer_losses": MONEY_TYPE,
        "house_profit": MONEY_TYPE,
    },
    ("table_id", "window_end"),
    dated_by="window_end",
)


def build_house_pnl_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that computes house P&L per gaming table in five-minute tumbling windows."""

    def build_plan(inputs: Inputs) -> DataFrame:
        outcomes = inputs.table("outcome_events").select(
            "event_id", "event_us", "table_id", round_to_cents("payout").alias("won")
        )
        deduplicated = deduplicate_stream(inputs.watermarked(outcomes), per=PANE)
        pane_totals = group_by_pane(deduplicated, "table_id").agg(
            *alias_columns(house_aggregates())
        )
        return pane_totals.withColumn("window_end", col("pane.end"))

    return StreamJob("house_pnl", build_plan, warehouse.table(HOUSE_PNL).insert_new)


BETTING_SESSIONS = TableSpec(
    "betting_sessions",
    {
        "player_id": "string",
        "table_id": "string",
        "first_bet_at": "timestamp",
        "last_bet_at": "timestamp",
        "bets": "bigint",
        "total_staked": MONEY_TYPE,
        "bet_spread": "double",
    },
    ("player_id", "table_id", "first_bet_at"),
    dated_by="first_bet_at",
)


def build_betting_sessions_job(
    warehouse: Warehouse, max_gap: timedelta = timedelta(minutes=5)
) -> StreamJob:
    """Build a job that computes total stakes and bet spread per session window.

    A session ends after ``max_gap`` without a bet.
    """

    def build_plan(inputs: Inputs) -> DataFrame:
        bets = inputs.table("bet_events").select(
            "event_id", "event_us", "player_id", "table_id", "bet_amount", "is_shuffle"
        )
        non_shuffle_amount = when(~col("is_shuffle"), col("bet_amount"))
        return (
            deduplicate_stream(inputs.watermarked(bets))
            .groupBy(
                "player_id",
                "table_id",
                session_window("event_time", format_interval(max_gap)),
            )
            .agg(
                timestamp_micros(F.min("event_us")).alias("first_bet_at"),
                timestamp_micros(F.max("event_us")).alias("last_bet_at"),
                count("*").alias("bets"),
                total(round_to_cents("bet_amount")).alias("total_staked"),
                try_divide(F.max(non_shuffle_amount), F.min(non_shuffle_amount)).alias(
                    "bet_spread"
                ),
            )
        )

    return StreamJob(
        "betting_sessions", build_plan, warehouse.table(BETTING_SESSIONS).insert_new
    )


FLOOR_ACTIVITY = TableSpec(
    "floor_activity",
    {
        "window_end": "timestamp",
        "bets": "bigint",
        "distinct_players": "bigint",
        "distinct_tables": "bigint",
        "distinct_rounds": "bigint",
    },
    ("window_end",),
    dated_by="window_end",
)


def build_floor_activity_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that estimates distinct players, gaming tables and rounds per detector window.

    State is bounded to three fixed-size HyperLogLog sketches per window, regardless of cardinality.
    """
    columns_by_metric = {
        "distinct_players": ["player_id"],
        "distinct_tables": ["table_id"],
        "distinct_rounds": ["table_id", "round_id"],
    }

    def build_plan(inputs: Inputs) -> DataFrame:
        bets = inputs.table("bet_events").select(
            "event_us", "player_id", "table_id", "round_id"
        )
        estimates = {
            name: hll_sketch_estimate(distinct_sketch(*columns))
            for name, columns in columns_by_metric.items()
        }
        windows = group_by_window(inputs.watermarked(bets)).agg(
            count("*").alias("bets"), *alias_columns(estimates)
        )
        return windows.withColumn("window_end", col("window.end"))

    return StreamJob(
        "floor_activity", build_plan, warehouse.table(FLOOR_ACTIVITY).insert_new
    )


_BET_ID_FIELDS = {
    "event_id": "string",
    "player_id": "string",
    "table_id": "string",
    "round_id": "string",
}

SETTLEMENTS = TableSpec(
    "settlements",
    _BET_ID_FIELDS
    | {
        "bet_at": "timestamp",
        "bet_amount": "double",
        "outcomes": "bigint",
        "net_payout": MONEY_TYPE,
        "settled_at": "timestamp",
    },
    ("event_id",),
    dated_by="bet_at",
)

_SETTLEMENT_LOG = TableSpec(
    "settlement_log",
    _BET_ID_FIELDS
    | {
        "event_us": "bigint",
        "event_time": "timestamp",
        "bet_amount": "double",
        "payout": "double",
    },
    ("event_id",),
    dated_by="event_time",
)


def build_settlement_job(
    warehouse: Warehouse, timeout: timedelta = timedelta(minutes=5)
) -> StreamJob:
    """Build a job that writes each bet with its result, or as unsettled, after ``timeout``.

    Streaming state buffers each bet until its timeout and each outcome until its event time, so
    every outcome is logged before the bets it could settle. Unlike a stream-stream join, the batch
    join avoids comparing every bet with every outcome for a hot key.
    """
    settlement_log = warehouse.table(_SETTLEMENT_LOG)
    settlements = warehouse.table(SETTLEMENTS)

    def build_plan(inputs: Inputs) -> DataFrame:
        bets = inputs.table("bet_events").select(
            *_BET_ID_FIELDS, "event_us", "bet_amount"
        )
        outcomes = inputs.table("outcome_events").select(
            *_BET_ID_FIELDS, "event_us", "payout"
        )
        return deduplicate_stream(
            union_all(inputs.watermarked(bets, timeout), inputs.watermarked(outcomes))
        )

    def write_batch(batch_df: DataFrame) -> None:
        due_bets = settlement_log.append(batch_df).where(col("bet_amount").isNotNull())
        if time_range := get_time_range(due_bets, "event_time"):
            recent_events = settlement_log.read(
                TimeRange(time_range.start - timeout, time_range.end)
            )
            outcomes = recent_events.where(col("payout").isNotNull())
            settlements.insert_new(join_bets_to_outcomes(due_bets, outcomes, timeout))

    return StreamJob("bet_settlement", build_plan, write_batch)
