"""Long-running service that streams broker topics into the dashboard's source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pitlens.operators.relational import get_time_range, union_all
from pitlens.rules import DETECTOR_RULES, DetectorRules
from pitlens.sinks.specs import (
    DETECTED_TEAMS,
    GAME_EVENTS,
    PLAYER_ANOMALIES,
    QUARANTINE,
)
from pitlens.sinks.table import Table
from pitlens.sinks.warehouse import Warehouse
from pitlens.sources.broker import WireSource
from pitlens.sources.catalog import Catalog
from pitlens.streaming.detectors import build_anomaly_store, build_broker_detector_jobs
from pitlens.streaming.feed import build_broker_feed_job
from pitlens.streaming.job import Mode, StreamOptions
from pitlens.streaming.runner import StreamRunner
from pitlens.streaming.team_service import (
    TeamService,
    build_warehouse_loader,
    upsert_teams,
)


class SurveillanceService:
    """Runs the detectors, the event feed and periodic team detection against one broker.

    In live mode, team detection runs at startup and every 30 minutes of wall-clock time. In a
    bounded run, it runs once at the end, as of the latest event time.
    """

    def __init__(
        self,
        broker: WireSource,
        catalog: Catalog,
        warehouse: Warehouse,
        options: StreamOptions,
        rules: DetectorRules = DETECTOR_RULES,
    ):
        self._rules = rules
        self._broker = broker
        self._catalog = catalog
        self._warehouse = warehouse
        self._is_live = options.mode is Mode.LIVE
        self._runner = StreamRunner(broker, warehouse, options)

        def read_seed_data(table_name: str) -> DataFrame | None:
            # Tables written to the data folder supersede the existing ones, so inherit their rows.
            is_same_folder = catalog.folder.rstrip("/") == warehouse.folder
            return catalog.read_or_empty(table_name) if is_same_folder else None

        self._anomalies = warehouse.table(
            PLAYER_ANOMALIES, read_seed_data("stored_anomalies")
        )
        self._teams = warehouse.table(DETECTED_TEAMS, read_seed_data("stored_teams"))
        self._feed = warehouse.table(GAME_EVENTS)
        self._quarantine = warehouse.table(QUARANTINE)

    def run(self) -> None:
        jobs = build_broker_detector_jobs(
            self._broker, build_anomaly_store(self._anomalies), self._rules
        )
        jobs.append(build_broker_feed_job(self._broker, self._warehouse))
        input_loader = build_warehouse_loader(self._warehouse, self._catalog)
        if self._is_live:
            jobs.append(TeamService(self._warehouse, self._teams, input_loader).timer())
        self._runner.run(*(job.prefixed("service") for job in jobs))
        if not self._is_live and (
            time_range := get_time_range(self._feed.read(), "event_time")
        ):
            upsert_teams(self._teams, *input_loader(time_range.end), time_range.end)

    def stop(self) -> None:
        """Signal ``run`` to return. Live jobs drain the available input first."""
        self._runner.stop()

    def inventory(self) -> DataFrame:
        """Return the row count and the earliest and latest timestamp per table and row kind."""

        def read_projection(table: Table, kind_expr: str, time_col: str) -> DataFrame:
            name_expr = f"'{table.spec.name}' AS table_name"
            return table.read().selectExpr(
                name_expr, f"{kind_expr} AS kind", f"{time_col} AS at"
            )

        combined_df = union_all(
            read_projection(self._anomalies, "anomaly_type", "anomaly_detected_at"),
            read_projection(self._feed, "event_type", "event_time"),
            read_projection(self._teams, "'TEAM'", "detected_at"),
            read_projection(self._quarantine, "reason", "arrived_at"),
        )
        return combined_df.groupBy("table_name", "kind").agg(
            count("*").alias("stored_rows"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
