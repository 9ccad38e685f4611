"""Tests for the database mirror that do not require a database server.

SQL statements run on in-process DuckDB, which shares PostgreSQL's upsert syntax. JDBC calls run on
the in-memory Derby database embedded in Spark's JVM.
"""

import threading
from decimal import Decimal

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from pitlens.operators.detectors import keep_top_findings, detect_wonging
from pitlens.plans import feed, teams
from pitlens.schemas import ANOMALIES, to_ddl
from pitlens.sinks.database import Database
from pitlens.sinks.specs import PLAYER_ANOMALIES, PLAYERS
from pitlens.sinks.warehouse import Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.streaming.detectors import build_anomaly_store
from pitlens.streaming.team_service import build_warehouse_loader
from tests.support.compare import arrow_to_records, values
from tests.support.jobs import run
from tests.support.rows import (
    START,
    alert,
    player,
    make_shared_round_bets,
    make_seat,
    write_tables,
)


class InProcessDatabase:
    def __init__(self, spark):
        self.spark = spark
        self.connection = duckdb.connect()
        self._lock = threading.Lock()

    def execute(self, *statements):
        with self._lock:
            self.connection.execute("; ".join(["BEGIN", *statements, "COMMIT"]))

    def load(self, df, table):
        """Insert every row twice to simulate task retries."""
        arrow_table = df.toArrow()
        with self._lock:
            self.connection.register("loaded", arrow_table)
            self.connection.execute(
                f"INSERT INTO {table} FROM loaded UNION ALL FROM loaded"
            )
            self.connection.unregister("loaded")

    def read(self, table):
        with self._lock:
            return self.spark.createDataFrame(
                self.connection.sql(f"FROM {table}").to_arrow_table()
            )

    def rows(self, table, columns):
        result = self.connection.sql(f"SELECT {', '.join(columns)} FROM {table}")
        return arrow_to_records(result.to_arrow_table())


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output, InProcessDatabase(spark))


def test_alert_upsert_into_existing_table_keeps_highest_confidence(
    spark, catalog_of, warehouse
):
    columns_ddl = to_ddl(ANOMALIES).replace("timestamp", "timestamptz")
    primary_key = "PRIMARY KEY (player_id, anomaly_type, anomaly_detected_at)"
    warehouse.database.execute(
        f"CREATE TABLE player_anomalies ({columns_ddl}, {primary_key})"
    )
    store = build_anomaly_store(warehouse.table(PLAYER_ANOMALIES))
    for true_count in (1.2, 1.8, 1.4):
        store(
            keep_top_findings(
                detect_wonging(
                    catalog_of(seat_events=[make_seat("A", 0, true_count)]).seats
                )
            )
        )
    expected = {"wonging_score": Decimal("1.8"), "anomaly_confidence": Decimal("0.9")}
    assert warehouse.database.rows("player_anomalies", expected) == [expected]


def test_team_upsert_preserves_name_updated_in_database(spark, catalog_of, warehouse):
    alerts = [alert("A"), alert("B")]
    data_dir = catalog_of(
        bet_events=make_shared_round_bets("AB", 10), stored_anomalies=alerts
    ).folder
    teams.team_detection_upsert(spark, data_dir, output=warehouse)
    warehouse.database.execute("UPDATE detected_teams SET team_name = 'renamed'")
    write_tables(data_dir, bet_events=make_shared_round_bets("AB", 10, first=10))
    teams.team_detection_upsert(spark, data_dir, output=warehouse)
    expected = {
        "team_name": "renamed",
        "team_correlation": Decimal("0.40"),
        "player_ids": ["A", "B"],
    }
    assert warehouse.database.rows("detected_teams", expected) == [expected]


def test_team_job_falls_back_to_database_roster(spark, catalog_of, warehouse, tmp_path):
    warehouse.table(PLAYERS)
    warehouse.database.execute(
        "INSERT INTO players (player_id, team_id) VALUES ('A', 'CREW')"
    )
    expected_by_catalog = {
        Catalog(spark, str(tmp_path)): ["A"],
        catalog_of(players=[player("B")]): ["B"],
    }
    for catalog, expected in expected_by_catalog.items():
        _, _, players_df = build_warehouse_loader(warehouse, catalog)(START)
        assert values(players_df, "player_id") == expected


def test_jdbc_statements_execute_atomically(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(
        spark, "jdbc:derby:memory:pitlens", {"create": "true"}, max_connections=2
    )
    database.execute("CREATE TABLE numbers (id BIGINT)")
    database.load(spark.range(3), "numbers")
    with pytest.raises(Py4JJavaError):
        database.execute("DELETE FROM numbers", "INSERT INTO missing VALUES (1)")
    assert values(database.read("numbers"), "id") == [0, 1, 2]
