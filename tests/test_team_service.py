from datetime import UTC, datetime

import pytest

from pitlens.functions.time import TimeRange, from_epoch_micros
from pitlens.plans import teams
from pitlens.sinks.specs import DETECTED_TEAMS
from pitlens.sinks.table import Table
from pitlens.sinks.warehouse import Warehouse
from pitlens.streaming.team_service import TEAM_RUNS
from tests.support.compare import values
from tests.support.jobs import CATCH_UP, run, running_live, wait_until
from tests.support.rows import START, alert, at, make_shared_round_bets, make_seat


def make_time_range(seconds: float) -> TimeRange:
    return TimeRange(START, from_epoch_micros(at(seconds)))


@pytest.fixture
def evening(catalog_of):
    """Write data where A and B form a team at the second run and C's alert arrives just after."""
    last_round_bets = make_shared_round_bets(
        "ABC", 1, first=9, arrived_at=from_epoch_micros(at(1800))
    )
    return catalog_of(
        bet_events=make_shared_round_bets("ABC", 9) + last_round_bets,
        stored_anomalies=[
            alert("A"),
            alert("B"),
            alert("C", created_at=from_epoch_micros(at(1801))),
        ],
        stored_teams=[{"detected_team_id": "TEAM_B"}, {"detected_team_id": "old"}],
    ).folder


def test_each_run_reads_point_in_time_data_even_after_crash(
    spark, evening, output, monkeypatch
):
    original_upsert = Table.upsert

    def upsert_then_crash(table, df):
        written_df = original_upsert(table, df)
        if table.spec is DETECTED_TEAMS and not written_df.isEmpty():
            raise OSError("a crash made up for the test")
        return written_df

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", upsert_then_crash)
        teams.team_job_service(
            spark, evening, output=output, during=make_time_range(1800)
        )
    run_log_df = teams.team_job_service(
        spark, evening, output=output, during=make_time_range(3600)
    )
    expected = [
        (at(0), 2, 0, 0, 0, 2),
        (at(1800), 2, 1, 1, 2, 3),
        (at(3600), 3, 2, 0, 3, 3),
    ]
    assert values(run_log_df, "*") == expected


def test_failed_run_writes_nothing_and_does_not_block_next_run(
    spark, evening, monkeypatch
):
    original_upsert = Table.upsert

    def fail_on_second_run(table, df):
        if table.spec is DETECTED_TEAMS and values(df, "detected_at") == [at(1800)]:
            raise OSError("a failure made up for the test")
        return original_upsert(table, df)

    monkeypatch.setattr(Table, "upsert", fail_on_second_run)
    run_log_df = teams.team_job_service(spark, evening, during=make_time_range(3600))
    assert values(run_log_df, "run_at", "teams_inserted") == [(at(0), 0), (at(3600), 1)]


def test_live_end_to_end_pipeline_writes_teams(spark, catalog_of, output):
    recent_offset = int((datetime.now(UTC) - START).total_seconds()) - 60
    data_dir = catalog_of(
        bet_events=make_shared_round_bets("AB", 10, recent_offset),
        seat_events=[make_seat(player_id, recent_offset, 2.0) for player_id in "AB"],
    ).folder
    next_year = from_epoch_micros(at(recent_offset + 366 * 86_400))
    initial_df = run(
        teams.teams_end_to_end,
        spark,
        data_dir,
        output=output,
        options=CATCH_UP,
        as_of=next_year,
    )
    assert initial_df.isEmpty()

    warehouse = Warehouse(spark, output)
    with running_live(teams.teams_end_to_end, spark, data_dir, output=output):
        wait_until(
            lambda: 1 in values(warehouse.table(TEAM_RUNS).read(), "teams_upserted")
        )
        assert values(warehouse.table(DETECTED_TEAMS).read(), "player_ids") == [
            ["A", "B"]
        ]
