"""Tests for the dashboard panels, using manually calculated expected results."""

from decimal import Decimal

import pytest

from pitlens.functions.time import from_epoch_micros
from pitlens.plans import dashboard, dashboard_sql, detection, players
from pitlens.rules import HIGH_BET_SPREAD, WONGING_ENTRY
from pitlens.sinks.warehouse import Warehouse
from pitlens.streaming.state import DASHBOARD_METRICS
from tests.support.compare import (
    assert_same_rows,
    query_duckdb,
    collect_records,
    values,
)
from tests.support.jobs import CATCH_UP, run, running_live, wait_until
from tests.support.rows import (
    alert,
    at,
    make_bet,
    make_outcome,
    player,
    make_seat,
    write_tables,
)


def test_summary_metrics_use_inclusive_24_hour_range(spark, catalog_of):
    in_range_alerts = [
        alert("A", 3600, anomaly_confidence="0.80"),
        alert("a", -82_800),
        alert("A"),
    ]
    in_range_alerts.append(alert("A", kind=HIGH_BET_SPREAD, anomaly_confidence="0.20"))
    data_dir = catalog_of(
        stored_anomalies=[*in_range_alerts, alert("B", 3601), alert("B", -82_801)],
        players=[player("A", "spotter")],
    ).folder
    expected = {
        dashboard.unique_flagged_players: (2,),
        dashboard.high_confidence_alerts: (2,),
        dashboard.avg_confidence: (pytest.approx(70),),
        dashboard.anomalies_by_type: (3, 1, 0),
        dashboard.detection_accuracy: (Decimal("66.67"), 0, None),
    }
    assert {
        panel: tuple(panel(spark, data_dir).first()) for panel in expected
    } == expected


def test_teams_view_preserves_member_order_and_duplicates(spark, catalog_of):
    timestamp_field = {"detected_at": from_epoch_micros(at(0))}
    stored_teams = [
        {
            "detected_team_id": "a",
            "player_ids": ["B", None, "A", "B"],
            "actual_team_names": [],
        }
        | timestamp_field,
        {"detected_team_id": "b"} | timestamp_field,
        {"detected_team_id": "undated"},
    ]
    teams_df = dashboard.detected_teams_view(
        spark, catalog_of(stored_teams=stored_teams).folder
    )
    assert values(teams_df, "members", "actual_team_names") == [
        ("B, A, B", ""),
        (None, None),
    ]


def test_panels_return_sorted_rows(spark, catalog_of):
    table_ids = ["T3", "T1", "T10", "T2"]
    data_dir = catalog_of(
        bet_events=[
            make_bet(name, second) for name, second in (("C", 2), ("A", 3), ("B", 1))
        ],
        seat_events=[
            make_seat(name, 0, 1.0, table_id=table_id)
            for name, table_id in zip("ABCD", table_ids)
        ],
        outcome_events=[make_outcome("B", 9, table_id="T2", bankroll_after=3000.0)],
        players=[player("A"), player("B")],
    ).folder
    lines = collect_records(dashboard.live_game_feed(spark, data_dir, table_id="T1"))
    assert [line["player"] for line in lines] == ["A", "C", "B", "B"]
    assert [
        row[0] for row in dashboard.active_tables(spark, data_dir).collect()
    ] == sorted(table_ids)
    assert list(
        map(tuple, dashboard.watchlist_from_events(spark, data_dir).collect())
    ) == [
        ("B", None, "T2", WONGING_ENTRY, 1, 0.5, 2000, 3),
        ("A", None, "T1", WONGING_ENTRY, 1, 0.5, 0, 0),
    ]


def test_blacklist_aggregates_only_flagged_players_or_reads_stored_state(
    spark, catalog_of
):
    data_dir = catalog_of(
        bet_events=[make_bet(name, 1, bankroll_after=2000.005) for name in "ABC"],
        outcome_events=[make_outcome("B", 2, table_id="T2")],
        stored_anomalies=[*map(alert, "ABD")],
        players=[*map(player, "ABCD")],
    ).folder
    from_events_df = dashboard.priority_blacklist(spark, data_dir)
    plan = from_events_df._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.partition("max(struct(")[2]

    run(players.player_state_stream, spark, data_dir, output=data_dir)
    from_state_df = dashboard.priority_blacklist(spark, data_dir)
    assert not any("_events" in path for path in from_state_df.inputFiles())
    assert_same_rows(
        collect_records(from_state_df),
        query_duckdb(data_dir, dashboard_sql.PRIORITY_BLACKLIST),
    )


def test_live_metrics_refresh_when_anomaly_table_changes(spark, catalog_of, output):
    data_dir = catalog_of(stored_anomalies=[alert("old")]).folder
    metrics_table = Warehouse(spark, output).table(DASHBOARD_METRICS)
    with running_live(
        dashboard.dashboard_figures_stream, spark, data_dir, output=output
    ):
        wait_until(lambda: values(metrics_table.read(), "total_anomalies") == [1])
        write_tables(data_dir, seat_events=[make_seat("new", 0, 2.0)])
        run(
            detection.detector_suite_upsert,
            spark,
            data_dir,
            output=data_dir,
            options=CATCH_UP,
        )
        wait_until(lambda: values(metrics_table.read(), "total_anomalies") == [2])
    single_run_df = run(dashboard.dashboard_figures_stream, spark, data_dir)
    assert values(single_run_df, "total_anomalies") == values(
        dashboard.total_anomalies(spark, data_dir), "*"
    )
