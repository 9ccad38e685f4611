"""The team detection batch job and the service that schedules it."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, lit

from pitlens.functions.time import TimeRange
from pitlens.operators.feed import extract_feed_bets
from pitlens.operators.relational import get_time_range, union_all
from pitlens.operators.teams import detect_teams, flagged_players
from pitlens.rules import TEAM_RULES
from pitlens.sinks.specs import GAME_EVENTS, PLAYER_ANOMALIES, PLAYERS
from pitlens.sinks.table import Table, TableSpec, first_written
from pitlens.sinks.warehouse import Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.storage import materialize, scratch_scope
from pitlens.streaming.job import StreamJob, build_timer_job

log = logging.getLogger(__name__)

# Returns the (alerts, bets, players) inputs for a run at the given time.
TeamInputLoader = Callable[[datetime], tuple[DataFrame, DataFrame, DataFrame]]

_RUN_METRIC_COLUMNS = "flagged_players teams_upserted teams_inserted players_in_teams teams_stored".split()

# A run is logged before its upsert and marked complete afterwards. On a retry its teams may already
# be stored, so the merge preserves teams_inserted from the first attempt.
TEAM_RUNS = TableSpec(
    "team_runs",
    {"run_at": "timestamp"}
    | dict.fromkeys(_RUN_METRIC_COLUMNS, "bigint")
    | {"is_complete": "boolean"},
    ("run_at",),
    merge=lambda: {"teams_inserted": first_written("teams_inserted")},
    present_if="is_complete",
)


def upsert_teams(
    teams: Table,
    alerts: DataFrame,
    bets: DataFrame,
    players: DataFrame,
    as_of: datetime,
) -> int:
    """Detect and upsert teams, then log and return the number upserted."""
    upserted_count = teams.upsert(detect_teams(alerts, bets, players, as_of)).count()
    log.info("upserted %d teams as of %s", upserted_count, as_of)
    return upserted_count


def build_warehouse_loader(warehouse: Warehouse, catalog: Catalog) -> TeamInputLoader:
    """Build a loader for the alerts and bets available in the warehouse when a run starts.

    Players are read from the data folder, falling back to the dashboard database.
    """
    anomalies = warehouse.table(PLAYER_ANOMALIES)
    feed = warehouse.table(GAME_EVENTS)

    def read_players() -> DataFrame:
        if warehouse.database and not catalog.has("players"):
            return warehouse.table(PLAYERS).read_database()
        return catalog.read_or_empty("players")

    return lambda as_of: (
        anomalies.read(TimeRange(start=as_of - TEAM_RULES.lookback)),
        extract_feed_bets(feed.read()),
        read_players(),
    )


def build_point_in_time_loader(catalog: Catalog) -> TeamInputLoader:
    """Build a loader for the alerts and bets written to the data folder by a run's as-of time."""
    return lambda as_of: (
        catalog.anomalies_during(TimeRange(start=as_of - TEAM_RULES.lookback)).where(
            coalesce("created_at", "anomaly_detected_at") <= lit(as_of)
        ),
        catalog.bets.where(col("arrived_at") <= lit(as_of)),
        catalog.read_or_empty("players"),
    )


class TeamService:
    """Upserts detected teams into ``teams`` every 30 minutes and logs each run in ``TEAM_RUNS``."""

    def __init__(
        self, warehouse: Warehouse, teams: Table, input_loader: TeamInputLoader
    ):
        self._spark = warehouse.spark
        self._teams = teams
        self._evidence = input_loader
        self._runs = warehouse.table(TEAM_RUNS)

    def timer(self) -> StreamJob:
        """Build the live job, which runs at startup and every interval, as of wall-clock time."""
        interval = TEAM_RULES.run_interval
        return build_timer_job(
            self._spark, "teams", interval, lambda: self._attempt(datetime.now(UTC))
        )

    def replay(self, time_range: TimeRange) -> None:
        """Backfill the runs scheduled in a time range, resuming after the last completed run.

        A failed run does not block later runs. If the final run fails, its error is raised.
        """
        completed_range = (
            get_time_range(self.run_log(), "run_at") if self._runs.exists() else None
        )
        error = None
        for run_index in range(
            (time_range.end - time_range.start) // TEAM_RULES.run_interval + 1
        ):
            as_of = time_range.start + run_index * TEAM_RULES.run_interval
            if completed_range is None or as_of > completed_range.end:
                error = self._attempt(as_of)
        if error:
            raise error

    def run_log(self) -> DataFrame:
        """Return one row per completed run, including runs that detected no teams."""
        return self._runs.read().drop("is_complete")

    def _attempt(self, as_of: datetime) -> Exception | None:
        try:
            with scratch_scope():
                self._run(as_of)
        except Exception as error:
            log.exception(
                "the team job as of %s failed; the next run will catch up", as_of
            )
            return error
        return None

    def _run(self, as_of: datetime) -> None:
        alerts, bets, players = self._evidence(as_of)
        detected = materialize(detect_teams(alerts, bets, players, as_of))
        existing = self._teams.read()
        new_teams = detected.join(existing, "detected_team_id", "left_anti")
        metric_dfs = (
            flagged_players(alerts, as_of),
            detected,
            new_teams,
            detected.select(explode("player_ids")).distinct(),
            union_all(existing, new_teams),
        )
        indicators = (
            df.select(lit(1).alias(name))
            for name, df in zip(_RUN_METRIC_COLUMNS, metric_dfs)
        )
        metrics = union_all(*indicators).agg(
            *(count(name).alias(name) for name in _RUN_METRIC_COLUMNS)
        )

        run_record = self._runs.upsert(metrics.withColumn("run_at", lit(as_of)))
        self._teams.upsert(detected)
        self._runs.upsert(run_record.withColumn("is_complete", lit(True)))
