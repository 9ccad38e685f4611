"""Read the input tables in a data folder as batch or streaming DataFrames."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitlens.functions.time import ALL_TIME, TimeRange
from pitlens.operators.feed import render_feed
from pitlens.operators.relational import union_all
from pitlens.schemas import EVENT_TABLES, INPUT_TABLES, to_ddl
from pitlens.sinks import specs
from pitlens.sinks.table import Table, TableSpec
from pitlens.storage import SharedPath

# Result tables that take precedence over an input table when present in the same folder.
_SUPERSEDED_BY = specs.EVENT_ARCHIVES | {
    "stored_anomalies": specs.PLAYER_ANOMALIES,
    "stored_teams": specs.DETECTED_TEAMS,
    "players": specs.PLAYERS,
    "gaming_tables": specs.GAMING_TABLES,
}


@dataclass(frozen=True)
class Catalog:
    """A data folder with one ``<table>.parquet`` file or directory per input table.

    If the folder is also the jobs' warehouse, batch reads prefer its result tables for events,
    alerts, teams, the roster and the feed. This lets downstream jobs and the dashboard read the
    output of upstream jobs.
    """

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        if table in _SUPERSEDED_BY and (
            result_table := self.stored(_SUPERSEDED_BY[table])
        ):
            return result_table.read().select(*INPUT_TABLES[table])
        return self.spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
            self._path(table)
        )

    def has(self, table: str) -> bool:
        """Return whether the input table, or a result table that supersedes it, exists."""
        has_result_table = (
            table in _SUPERSEDED_BY and self.stored(_SUPERSEDED_BY[table]) is not None
        )
        return has_result_table or SharedPath(self.spark, self._path(table)).exists()

    def read_or_empty(self, table: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it is missing (e.g. on a fresh install)."""
        if self.has(table):
            return self.read(table)
        return self.spark.createDataFrame([], to_ddl(INPUT_TABLES[table])).limit(0)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that also picks up newly added files."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if SharedPath(self.spark, self._path(table)).is_file():
            # The file stream source accepts a directory or glob pattern, but not a single file.
            return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
        return reader.parquet(self._path(table))

    @property
    def bets(self) -> DataFrame:
        return self.read("bet_events")

    @property
    def outcomes(self) -> DataFrame:
        return self.read("outcome_events")

    @property
    def seats(self) -> DataFrame:
        return self.read("seat_events")

    @property
    def plays(self) -> DataFrame:
        return self.read("play_events")

    @property
    def events(self) -> DataFrame:
        """The union of all four event tables."""
        return union_all(*(self.read(table) for table in EVENT_TABLES))

    @property
    def players(self) -> DataFrame:
        return self.read("players")

    @property
    def gaming_tables(self) -> DataFrame:
        return self.read("gaming_tables")

    @property
    def anomalies(self) -> DataFrame:
        return self.read("stored_anomalies")

    @property
    def teams(self) -> DataFrame:
        return self.read("stored_teams")

    def anomalies_during(self, time_range: TimeRange) -> DataFrame:
        """Return the anomalies detected within ``time_range``."""
        if result_table := self.stored(specs.PLAYER_ANOMALIES):
            return result_table.read(time_range)
        return self.anomalies.where(time_range.contains(col("anomaly_detected_at")))

    def feed(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return the feed rows within ``time_range``.

        Redelivered events appear as duplicates unless the feed is read from its result table.
        """
        if result_table := self.stored(specs.GAME_EVENTS):
            return result_table.read(time_range)
        return render_feed(
            self.events.where(time_range.contains_micros(col("event_us")))
        )

    def stored(self, spec: TableSpec) -> Table | None:
        """Return the result table for ``spec``, or None if it does not exist in this folder."""
        table = Table(self.spark, f"{self.folder}/{spec.name}", spec)
        return table if table.exists() else None

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
