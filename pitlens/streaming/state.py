"""Streaming jobs that maintain player state, shoe counts, entry warnings and dashboard KPIs."""

import threading
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pitlens.functions.time import ALL_TIME, TimeRange, event_time
from pitlens.operators.alerts import find_entry_warnings
from pitlens.operators.dashboard import (
    PANEL_COLUMNS,
    filter_alerts_by_time,
    compute_kpis_from_aggregates,
    compute_kpis,
    aggregate_player_alerts,
)
from pitlens.operators.feed import filter_feed_events
from pitlens.operators.relational import latest_event, get_time_range, union_all
from pitlens.operators.shoe import DEAL_ORDER, current_shoes, dealt_cards
from pitlens.operators.skew import skew_semi_join
from pitlens.schemas import ROUND_KEY
from pitlens.sinks.specs import PLAYER_ANOMALIES
from pitlens.sinks.table import TableSpec
from pitlens.sinks.warehouse import Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.storage import cached, materialize
from pitlens.streaming.job import Inputs, StreamJob, build_timer_job

PLAYER_STATE = TableSpec(
    "player_state",
    {
        "player_id": "string",
        "current_table": "string",
        "last_event_type": "string",
        "last_event_at": "timestamp",
        "last_bankroll": "double",
        "last_bet_at": "timestamp",
    },
    ("player_id",),
)


def build_player_state_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that tracks each player's latest table and bankroll, ignoring stale events."""

    def build_plan(inputs: Inputs) -> DataFrame:
        last_event = latest_event("table_id", "event_type")
        last_bet = latest_event("bankroll_after", where=col("bet_amount").isNotNull())
        return (
            filter_feed_events(inputs.events())
            .where(col("player_id").isNotNull())
            .groupBy("player_id")
            .agg(
                last_event["table_id"].alias("current_table"),
                last_event["event_type"].alias("last_event_type"),
                timestamp_micros(last_event["event_us"]).alias("last_event_at"),
                last_bet["bankroll_after"].alias("last_bankroll"),
                timestamp_micros(last_bet["event_us"]).alias("last_bet_at"),
            )
        )

    return StreamJob(
        "player_state", build_plan, warehouse.table(PLAYER_STATE).upsert, "update"
    )


def player_state_to_events(player_state: DataFrame) -> DataFrame:
    """Convert each player's state back to its source event. Bankroll is null except for bets."""
    return player_state.select(
        "player_id",
        unix_micros("last_event_at").alias("event_us"),
        lit("").alias("event_id"),
        col("current_table").alias("table_id"),
        when(col("last_event_type") == "bet", col("last_bankroll")).alias(
            "bankroll_after"
        ),
    )


_CARD_LOG = TableSpec(
    "card_log",
    {
        "event_id": "string",
        "table_id": "string",
        "round_id": "string",
        "event_us": "bigint",
        "event_time": "timestamp",
        "cards_remaining": "bigint",
        "depth": "bigint",
        "tag": "int",
    },
    ("event_id",),
    dated_by="event_time",
)

# The first card of each round, appended again with a later round_ended as the round progresses.
_OPENER_LOG = TableSpec(
    "opener_log",
    _CARD_LOG.layout | {"round_ended": "timestamp"},
    ("event_id",),
    "round_ended",
)

SHOE_STATE = TableSpec(
    "shoe_state",
    {
        "table_id": "string",
        "cards_seen": "bigint",
        "running_count": "bigint",
        "cards_remaining": "bigint",
        "true_count": "double",
        "last_card_at": "timestamp",
        "counted_from": "timestamp",
        "restarted": "boolean",
    },
    ("table_id",),
)


def build_shoe_count_job(warehouse: Warehouse, catalog: Catalog) -> StreamJob:
    """Build a job that tracks each gaming table's card count, independent of arrival order.

    A late card can fall anywhere in the sequence, so a simple running total would drift. Instead,
    cards are logged and each gaming table in a micro-batch is recounted from its last count reset.
    Only a round's first card can reset the count. That card is kept in streaming state, so rounds
    of any duration are handled without scanning the log for their start.
    """
    card_log = warehouse.table(_CARD_LOG)
    shoe_state = warehouse.table(SHOE_STATE)
    first_card_log = warehouse.table(_OPENER_LOG)

    def build_plan(inputs: Inputs) -> DataFrame:
        cards = dealt_cards(inputs.table("play_events"))
        first_card = F.min(struct(*DEAL_ORDER, "cards_remaining", "tag")).alias("first")
        rounds = cards.groupBy(*ROUND_KEY).agg(
            first_card, F.max(event_time()).alias("round_ended")
        )
        return union_all(cards, rounds.select(*ROUND_KEY, "first.*", "round_ended"))

    def read_cards(tables: DataFrame, during: TimeRange) -> DataFrame:
        """Read the tables' cards in a time range, plus the first card of each overlapping round."""
        return skew_semi_join(
            union_all(card_log.read(during), first_card_log.read(during)),
            tables,
            ["table_id"],
        )

    def compute_counts(cards: DataFrame) -> DataFrame:
        return current_shoes(
            cards.drop("event_time", "round_ended"), catalog.gaming_tables
        )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.withColumn("event_time", event_time())) as cached_df:
            new_cards = card_log.append(cached_df.where(col("round_ended").isNull()))
            first_card_log.append(cached_df.where(col("round_ended").isNotNull()))
        if not shoe_state.exists():
            shoe_state.upsert(compute_counts(card_log.read()))
            return
        affected = new_cards.groupBy("table_id").agg(
            F.min("event_time").alias("arrived_from")
        )
        affected = materialize(affected.join(shoe_state.read(), "table_id", "left"))
        if not (
            time_range := get_time_range(
                affected, least("arrived_from", "counted_from")
            )
        ):
            return
        recount_range = TimeRange(start=time_range.start)
        shoes = materialize(compute_counts(read_cards(affected, recount_range)))

        # A late card can invalidate the last reset. Recount those tables from their full history.
        confirmed = shoes.where(
            col("restarted") & recount_range.contains(col("counted_from"))
        )
        invalidated = affected.where("restarted").join(
            confirmed, "table_id", "left_anti"
        )
        if not invalidated.isEmpty():
            recounted = compute_counts(read_cards(invalidated, ALL_TIME))
            shoes = union_all(
                shoes.join(invalidated, "table_id", "left_anti"), recounted
            )
        shoe_state.upsert(shoes)

    return StreamJob("shoe_count", build_plan, write_batch, "update")


ENTRY_WARNINGS = TableSpec(
    "entry_warnings",
    {
        "event_id": "string",
        "player_id": "string",
        "player_name": "string",
        "table_id": "string",
        "seated_at": "timestamp",
        "true_count": "double",
        "prior_alerts": "bigint",
        "highest_confidence": "decimal(3,2)",
        "last_alert_at": "timestamp",
    },
    ("event_id",),
    dated_by="seated_at",
)


def build_entry_warning_job(
    warehouse: Warehouse, catalog: Catalog, lookback: timedelta = timedelta(hours=2)
) -> StreamJob:
    """Build a job that warns when recently flagged players sit down, reloading alerts per batch."""
    warnings = warehouse.table(ENTRY_WARNINGS)

    def build_plan(inputs: Inputs) -> DataFrame:
        seat_events = inputs.table("seat_events")
        return seat_events.select(
            "event_id", "event_us", "player_id", "table_id", "true_count"
        )

    def write_batch(seat_events: DataFrame) -> None:
        with cached(seat_events):
            if time_range := get_time_range(seat_events, event_time()):
                alerts = catalog.anomalies_during(
                    TimeRange(time_range.start - lookback, time_range.end)
                )
                warnings.insert_new(
                    find_entry_warnings(seat_events, alerts, catalog.players, lookback)
                )

    return StreamJob("entry_warnings", build_plan, write_batch)


_TYPE_COUNT_FIELDS = dict.fromkeys(PANEL_COLUMNS.values(), "bigint")

_PLAYER_ANOMALY_COUNTS = TableSpec(
    "player_tallies",
    {
        "player_id": "string",
        "total_anomalies": "bigint",
        "high_confidence": "bigint",
        "confidence_sum": "decimal(20,2)",
    }
    | _TYPE_COUNT_FIELDS,
    ("player_id",),
)

DASHBOARD_METRICS = TableSpec(
    "dashboard_figures",
    {
        "total_anomalies": "bigint",
        "unique_players": "bigint",
        "high_confidence": "bigint",
        "avg_confidence": "double",
    }
    | _TYPE_COUNT_FIELDS,
    key=(),
)


class DashboardMetrics:
    """Maintains the dashboard KPIs in a single-row table that is overwritten on each refresh.

    Once the detectors' alert table exists in the data folder, it becomes the source. The KPIs are
    then fully recomputed for the dates in the range, since an upsert can modify an old alert.
    """

    refresh_every = timedelta(seconds=5)

    def __init__(self, warehouse: Warehouse, catalog: Catalog, during: TimeRange):
        self._catalog = catalog
        self._during = during
        self._tallies = warehouse.table(_PLAYER_ANOMALY_COUNTS)
        self._shown_version = 0
        self._publishing = threading.RLock()
        self.table = warehouse.table(
            DASHBOARD_METRICS, compute_kpis_from_aggregates(self._tallies.read())
        )

    def alert_stream_job(self) -> StreamJob:
        """Build a job that updates the KPIs from incoming alert files.

        Streaming aggregations don't support exact distinct counts, so the state holds per-player
        aggregates, which are rolled up into the KPIs.
        """

        def build_plan(inputs: Inputs) -> DataFrame:
            return aggregate_player_alerts(
                filter_alerts_by_time(inputs.table("stored_anomalies"), self._during)
            )

        def write_batch(updated_aggregates: DataFrame) -> None:
            self._tallies.upsert(updated_aggregates)
            with self._publishing:
                if not self.follow_alert_table():
                    self.table.replace_all(
                        compute_kpis_from_aggregates(self._tallies.read())
                    )

        return StreamJob(
            "dashboard_figures", build_plan, write_batch, "update", self.refresh_every
        )

    def alert_table_job(self) -> StreamJob:
        """Build a job that polls the detectors' alert table while the dashboard is live."""
        spark = self._catalog.spark
        return build_timer_job(
            spark, "dashboard_refresh", self.refresh_every, self.follow_alert_table
        )

    def follow_alert_table(self) -> bool:
        """Refresh the KPIs from the detectors' alert table. Return False if it doesn't exist."""
        if not (alert_table := self._catalog.stored(PLAYER_ANOMALIES)):
            return False
        with self._publishing:
            if (version := alert_table.version()) != self._shown_version:
                self.table.replace_all(compute_kpis(alert_table.read(self._during)))
                self._shown_version = version
        return True
