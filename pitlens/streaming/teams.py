"""Streaming jobs that incrementally maintain the team and player correlation tables."""

import threading
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, unix_micros

from pitlens import schemas
from pitlens.functions.time import MINUTE, TimeRange, event_time, time_bucket_index
from pitlens.operators.coplay import (
    pair_players_by_round,
    get_round_players,
    join_player_columns,
)
from pitlens.operators.detectors import filter_bets_with_count
from pitlens.operators.network import get_opening_bets, compute_pair_correlations
from pitlens.operators.relational import get_time_range, union_all
from pitlens.operators.skew import skew_semi_join
from pitlens.operators.teams import build_links, build_star_teams
from pitlens.operators.windows import PANE, WINDOW
from pitlens.rules import TEAM_RULES, TeamRules
from pitlens.schemas import PLAYER_PAIR_KEY, ROUND_KEY
from pitlens.sinks.table import TableSpec
from pitlens.sinks.warehouse import Warehouse
from pitlens.storage import materialize
from pitlens.streaming.detectors import card_counting_job, wonging_job
from pitlens.streaming.job import Inputs, StreamJob

_SEAT_FIELDS = dict.fromkeys([*ROUND_KEY, "player_id"], "string")
_PAIR_FIELDS = dict.fromkeys(PLAYER_PAIR_KEY, "string")

_FLAGGED_PLAYERS = TableSpec(
    "team_flags",
    {"player_id": "string", "flagged_at": "timestamp"},
    ("player_id",),
    merge=lambda: {"flagged_at": F.max("flagged_at")},
)
_PRESENCE_LOG = TableSpec("presence_log", _SEAT_FIELDS, (*_SEAT_FIELDS,))
_SUSPECT_PRESENCE = TableSpec("suspect_presence", _SEAT_FIELDS, (*_SEAT_FIELDS,))
_TRACED_SUSPECTS = TableSpec("traced_suspects", {"player_id": "string"}, ("player_id",))
_TEAM_LINKS = TableSpec(
    "team_links",
    _PAIR_FIELDS | {"shared_rounds": "bigint"},
    (*PLAYER_PAIR_KEY,),
    merge=lambda: {"shared_rounds": F.max("shared_rounds")},
)

_TEAM_COLUMNS = (
    "detected_team_id member_count team_correlation detected_at team_name player_ids"
)
LIVE_TEAMS = TableSpec(
    "live_teams",
    {name: schemas.TEAMS[name] for name in _TEAM_COLUMNS.split()},
    ("detected_team_id",),
)


class TeamTracker:
    """Incrementally updates ``LIVE_TEAMS`` from the bet and seat streams.

    An alert can arrive long before or after a team's shared rounds, so both are persisted in tables
    rather than in expiring streaming state. Each batch recomputes only the affected players' links
    and teams. Flags and link counts grow monotonically, so replaying a batch is idempotent.

    Flagged players' rounds are stored in a separate table. The full presence log is scanned only
    to backfill the history of a newly flagged player.
    """

    def __init__(self, warehouse: Warehouse, rules: TeamRules = TEAM_RULES):
        self._rules = rules
        self._flags = warehouse.table(_FLAGGED_PLAYERS)
        self._presence = warehouse.table(_PRESENCE_LOG)
        self._suspect_presence = warehouse.table(_SUSPECT_PRESENCE)
        self._traced = warehouse.table(_TRACED_SUSPECTS)
        self._links = warehouse.table(_TEAM_LINKS)
        self._teams = warehouse.table(LIVE_TEAMS)
        self._refreshing = threading.Lock()

    def flag_jobs(self) -> list[StreamJob]:
        jobs = [card_counting_job(self._store_alerts), wonging_job(self._store_alerts)]
        return [replace(job.prefixed("team"), flush_every=MINUTE) for job in jobs]

    def presence_job(self) -> StreamJob:
        def build_plan(inputs: Inputs) -> DataFrame:
            return inputs.table("bet_events").select(*_SEAT_FIELDS)

        return StreamJob(
            "team_presence", build_plan, self._store_bets, flush_every=MINUTE
        )

    def _store_alerts(self, alerts: DataFrame) -> None:
        latest = alerts.groupBy("player_id").agg(
            F.max("anomaly_detected_at").alias("flagged_at")
        )
        with self._refreshing:
            flagged = self._flags.upsert(latest)
            newly_flagged = flagged.join(self._traced.read(), "player_id", "left_anti")
            if not newly_flagged.isEmpty():
                if self._presence.exists():
                    history = skew_semi_join(
                        self._presence.read(), newly_flagged, ["player_id"]
                    )
                    self._suspect_presence.append(history)
                self._traced.append(newly_flagged)
            self._refresh(flagged)

    def _store_bets(self, bets: DataFrame) -> None:
        with self._refreshing:
            is_first_batch = not self._presence.exists()
            new_presence = self._presence.append(get_round_players(bets))
            suspects = skew_semi_join(new_presence, self._flags.read(), ["player_id"])
            self._refresh(
                self._suspect_presence.append(suspects),
                concerns_everyone=is_first_batch,
            )

    def _refresh(self, changes: DataFrame, concerns_everyone: bool = False) -> None:
        if not self._suspect_presence.exists() or changes.isEmpty():
            return
        presence = self._suspect_presence.read()
        if not concerns_everyone:
            affected_rounds = skew_semi_join(presence, changes, ["player_id"])
            presence = materialize(
                skew_semi_join(presence, affected_rounds, ROUND_KEY).distinct()
            )
        player_pairs = pair_players_by_round(presence, self._rules.min_shared_rounds)
        updated_links = self._links.upsert(build_links(player_pairs, self._rules))

        links = skew_semi_join(self._links.read(), updated_links, ["player_id_1"])
        links_with_flags = join_player_columns(links, self._flags.read())
        detected_at = F.max(greatest("flagged_at_1", "flagged_at_2")).alias(
            "detected_at"
        )
        self._teams.upsert(
            build_star_teams(links_with_flags, detected_at, rules=self._rules)
        )


_OPENING_BET_LOG = TableSpec(
    "opening_bet_log",
    _SEAT_FIELDS
    | {
        "event_id": "string",
        "event_us": "bigint",
        "event_time": "timestamp",
        "bet_amount": "double",
    },
    ("event_id",),
    dated_by="event_time",
)

# Earliest start and latest end of rounds, bucketed by the minute of each round's latest bet.
_ROUND_SPANS = TableSpec(
    "round_spans",
    {"began": "timestamp", "ended": "timestamp"},
    ("began", "ended"),
    "ended",
)

PLAYER_CORRELATIONS = TableSpec(
    "player_correlations",
    _PAIR_FIELDS
    | {"window_end": "timestamp", "shared_rounds": "bigint", "bet_corr": "double"},
    (*PLAYER_PAIR_KEY, "window_end"),
    dated_by="window_end",
    present_if="shared_rounds IS NOT NULL",
)


def build_pair_correlation_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that updates ``PLAYER_CORRELATIONS`` once per window slide.

    Bets are logged, and the windows a micro-batch can affect are recomputed from the log. Unlike
    a stream-stream self-join, this corrects windows when bets arrive late and safely pairs players
    in rounds of any size. Streaming state tracks each round's start and end time, so the log is
    scanned only as far back as the start of the affected rounds.
    """
    bet_log = warehouse.table(_OPENING_BET_LOG)
    correlations = warehouse.table(PLAYER_CORRELATIONS)
    round_spans = warehouse.table(_ROUND_SPANS)

    def build_plan(inputs: Inputs) -> DataFrame:
        bets = filter_bets_with_count(inputs.table("bet_events"))
        span_aggs = F.min(event_time()).alias("began"), F.max(event_time()).alias(
            "ended"
        )
        rounds = bets.groupBy(*ROUND_KEY).agg(*span_aggs)
        return union_all(
            bets.select(*_SEAT_FIELDS, "event_id", "event_us", "bet_amount"), rounds
        )

    def read_round_bets(during: TimeRange) -> DataFrame:
        overlapping_spans = round_spans.read(TimeRange(start=during.start))
        start = get_time_range(overlapping_spans, "began").start
        return skew_semi_join(
            bet_log.read(TimeRange(start, during.end)), bet_log.read(during), ROUND_KEY
        )

    def write_batch(batch_df: DataFrame) -> None:
        is_first_batch = not bet_log.exists()
        batch_df = materialize(batch_df)
        bets = batch_df.dropna(subset=["event_id"])
        rounds = batch_df.dropna(subset=["ended"])
        rounds_by_minute = rounds.groupBy(
            time_bucket_index(unix_micros("ended"), MINUTE)
        )
        spans = round_spans.append(
            rounds_by_minute.agg(
                F.min("began").alias("began"), F.max("ended").alias("ended")
            )
        )
        new_bets = bet_log.append(
            get_opening_bets(bets).withColumn("event_time", event_time())
        )
        if is_first_batch:
            correlations.upsert(compute_pair_correlations(new_bets))
        elif batch_range := get_time_range(
            spans.selectExpr("explode(array(began, ended)) AS at"), "at"
        ):
            affected_range = TimeRange(batch_range.start, batch_range.end + WINDOW)
            opening_bets = materialize(
                get_opening_bets(read_round_bets(batch_range.widened(WINDOW)))
            )
            updates = compute_pair_correlations(opening_bets).where(
                affected_range.contains(col("window_end"))
            )
            # Stored windows that no longer have enough rounds get nulls, which act as tombstones.
            join_keys = list(PLAYER_CORRELATIONS.key)
            correlations.upsert(
                updates.join(
                    correlations.read(affected_range).select(join_keys),
                    join_keys,
                    "full",
                )
            )

    return StreamJob(
        "pair_correlation", build_plan, write_batch, "update", flush_every=PANE
    )
