import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pitlens.functions.time import DAY, to_micros
from pitlens.plans import broker, detection, games, teams
from pitlens.sinks.specs import DETECTED_TEAMS, GAME_EVENTS
from pitlens.sinks.table import Table
from pitlens.sinks.warehouse import Warehouse
from pitlens.sources.broker import RecordedBroker
from pitlens.sources.catalog import Catalog
from pitlens.streaming.feed import build_feed_job
from pitlens.streaming.job import StreamJob, StreamOptions
from pitlens.streaming.runner import BacklogClosedError, StreamRunner
from pitlens.streaming.service import SurveillanceService
from pitlens.streaming.teams import PLAYER_CORRELATIONS
from tests.support.compare import values
from tests.support.jobs import BACKLOG, CATCH_UP, LIVE, run, running_live, wait_until
from tests.support.plain_avro import REGISTRY, TOPICS, encode_frame, make_message
from tests.support.rows import (
    START,
    alert,
    at,
    make_bet,
    make_outcome,
    make_shared_round_bets,
    make_seat,
    write_tables,
)


def test_default_lateness_and_restart_options():
    options = StreamOptions()
    assert options.lateness == timedelta(seconds=5)
    assert (options.max_restarts, options.restart_delay) == (10, timedelta(seconds=15))


def test_failing_job_raises_after_max_restarts(spark, catalog_of, output):
    attempts = []

    def failing_sink(batch_df):
        attempts.append(batch_df.count())
        raise OSError("a failure made up for the test")

    options = replace(BACKLOG, max_restarts=2, restart_delay=timedelta())
    runner = StreamRunner(
        catalog_of(bet_events=[make_bet("A", 0)]), Warehouse(spark, output), options
    )
    with pytest.raises(StreamingQueryException):
        runner.run(
            StreamJob("broken", lambda inputs: inputs.table("bet_events"), failing_sink)
        )
    assert attempts == [1, 1, 1]


def test_window_accepts_late_rows_until_watermark_passes_its_end(
    spark, catalog_of, output
):
    data_dir = catalog_of().folder

    def process_batch(*seconds: float) -> list[tuple]:
        write_tables(
            data_dir, outcome_events=[make_outcome("A", second) for second in seconds]
        )
        pnl_df = games.house_pnl_stream(
            spark, data_dir, output=output, options=CATCH_UP
        )
        return values(pnl_df, "window_end", "hands_played")

    assert process_batch(10, 304) == []
    assert process_batch(20, 305) == [(at(300), 2)]
    assert process_batch(30) == [(at(300), 2)]


def test_late_bet_is_counted_in_open_windows(spark, catalog_of, output):
    data_dir = catalog_of(
        bet_events=[make_bet("A", second) for second in range(4)] + [make_bet("B", 610)]
    ).folder
    detection.bet_spread_stream(spark, data_dir, output=output, options=CATCH_UP)
    write_tables(data_dir, bet_events=[make_bet("A", 5, 500.0)])
    alerts_df = detection.bet_spread_stream(
        spark, data_dir, output=output, options=BACKLOG
    )
    assert values(alerts_df, "anomaly_detected_at") == [
        at(300 * i) for i in range(3, 7)
    ]


def test_batched_backlog_keeps_out_of_order_rows_and_rejects_further_runs(
    spark, catalog_of, output
):
    data_dir = catalog_of(outcome_events=[make_outcome("A", 9000)]).folder
    write_tables(data_dir, outcome_events=[make_outcome("A", 0)])
    batched_options = replace(BACKLOG, files_per_batch=1)
    pnl_df = games.house_pnl_stream(
        spark, data_dir, output=output, options=batched_options
    )
    assert values(pnl_df, "window_end") == [at(300), at(9300)]

    write_tables(data_dir, outcome_events=[make_outcome("A", 20_000)])
    for options in (CATCH_UP, BACKLOG):
        with pytest.raises(BacklogClosedError):
            games.house_pnl_stream(spark, data_dir, output=output, options=options)


def test_wonging_stream_keeps_max_score_per_second_across_batches(
    spark, catalog_of, output
):
    data_dir = catalog_of().folder
    for count in (1.2, 1.8, 1.4):
        write_tables(data_dir, seat_events=[make_seat("A", count - 1, count)])
        alerts_df = detection.wonging_stream(
            spark, data_dir, output=output, options=CATCH_UP
        )
    assert values(alerts_df, "anomaly_detected_at", "wonging_score") == [(at(0), 1.8)]


def test_late_bet_can_retract_pair_correlation(spark, catalog_of, output):
    boundary_bets = [make_bet("A", -5, round_id="x"), make_bet("B", 20, round_id="x")]
    data_dir = catalog_of(
        bet_events=make_shared_round_bets("AB", 9) + boundary_bets
    ).folder
    pairs_df = teams.pair_correlation_stream(
        spark, data_dir, output=output, options=CATCH_UP
    )
    assert values(pairs_df, "window_end") == [at(300 * i) for i in range(1, 7)]

    write_tables(data_dir, bet_events=[make_bet("B", -4, round_id="x")])
    pairs_df = teams.pair_correlation_stream(
        spark, data_dir, output=output, options=CATCH_UP
    )
    assert values(pairs_df, "window_end") == [at(300 * i) for i in range(1, 6)]


@pytest.fixture
def reads(monkeypatch):
    """Record the table name and time ranges of every `Table.read` call."""
    calls, original_read = [], Table.read

    def record_read(table, *time_ranges):
        calls.append((table.spec.name, time_ranges))
        return original_read(table, *time_ranges)

    monkeypatch.setattr(Table, "read", record_read)
    return calls


def get_earliest_read_us(reads: list, table_name: str) -> int:
    return min(
        to_micros(ranges[0].start) if ranges else 0
        for name, ranges in reads
        if name == table_name
    )


def test_live_correlation_lookback_stops_at_first_window_of_long_round(
    spark, catalog_of, output, reads
):
    data_dir = catalog_of(
        bet_events=[make_bet("A", -90_000), make_bet("A", -7200, round_id="long")]
    ).folder
    correlations_table = Warehouse(spark, output).table(PLAYER_CORRELATIONS)
    run(teams.pair_correlation_stream, spark, data_dir, output=output, options=CATCH_UP)
    for bets in ([make_bet("B", 0, round_id="long")], make_shared_round_bets("AB", 9)):
        with running_live(
            teams.pair_correlation_stream, spark, data_dir, output=output
        ):
            write_tables(data_dir, bet_events=bets)
    expected = [(at(300 * i), 10) for i in range(1, 7)]
    assert values(correlations_table.read(), "window_end", "shared_rounds") == expected
    assert get_earliest_read_us(reads, "opening_bet_log") == at(-7200 - 1800)


def test_team_stream_reads_presence_log_only_for_newly_flagged_players(
    spark, catalog_of, output, reads
):
    def process_batch(**tables) -> list:
        reads.clear()
        write_tables(data_dir, **tables)
        teams_df = run(
            teams.team_detection_stream,
            spark,
            data_dir,
            output=output,
            options=CATCH_UP,
        )
        return values(teams_df, "player_ids", "detected_at")

    data_dir = catalog_of().folder
    flagged_seats = [make_seat("A", 0, 1.0), make_seat("B", 1, 1.0)]
    assert (
        process_batch(
            bet_events=make_shared_round_bets("ABC", 9), seat_events=flagged_seats
        )
        == []
    )
    next_batch = {
        "bet_events": make_shared_round_bets("ABC", 1, first=9),
        "seat_events": [make_seat("A", 2, 1.0)],
    }
    assert process_batch(**next_batch) == [(["A", "B"], at(2))]
    assert "presence_log" not in dict(reads)
    expected = [(["A", "B", "C"], at(3)), (["B", "C"], at(3))]
    assert process_batch(seat_events=[make_seat("C", 3, 1.0)]) == expected


def test_live_job_flushes_pending_rows_on_stop(spark, catalog_of, output):
    catalog = catalog_of(bet_events=[make_bet("A", 0)])
    warehouse = Warehouse(spark, output)
    feed_table = warehouse.table(GAME_EVENTS)
    runner = StreamRunner(catalog, warehouse, LIVE)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            runner.run, replace(build_feed_job(warehouse), flush_every=DAY)
        )
        try:
            wait_until(feed_table.exists)
            write_tables(catalog.folder, bet_events=[make_bet("B", 1)])
        finally:
            runner.stop()
        future.result()
    assert values(feed_table.read(), "player_id") == ["A", "B"]


def test_starting_job_stops_previous_instance(spark, catalog_of, output):
    catalog = catalog_of(bet_events=[make_bet("A", 0)])
    warehouse = Warehouse(spark, output)
    batches = []
    job = StreamJob("count", lambda inputs: inputs.table("bet_events"), batches.append)
    with ThreadPoolExecutor(1) as pool:
        previous_run = pool.submit(StreamRunner(catalog, warehouse, LIVE).run, job)
        wait_until(lambda: batches)
        StreamRunner(catalog, warehouse, CATCH_UP).run(job)
        previous_run.result(timeout=30)
    assert not spark.streams.active


def test_service_writes_alerts_feed_and_teams_from_messages(spark, catalog_of, output):
    recent_offset = int((datetime.now(UTC) - START).total_seconds()) - 60
    long_round_bets = [
        make_bet("B", recent_offset - 30_000, round_id="long"),
        make_bet("A", recent_offset, round_id="long"),
    ]
    events = make_shared_round_bets("AB", 9, recent_offset) + [
        make_seat(player_id, recent_offset, 2.0) for player_id in "AB"
    ]
    events += long_round_bets
    messages = [
        make_message(encode_frame(e), n, TOPICS[e["event_type"]])
        for n, e in enumerate(events)
    ]
    catalog = catalog_of(
        wire_messages=[*messages, make_message(b"", 99)], wire_schemas=REGISTRY
    )
    inventory_df = run(
        broker.live_broker_to_database,
        spark,
        catalog.folder,
        output=output,
        options=CATCH_UP,
    )
    assert values(inventory_df, "table_name", "kind", "stored_rows") == [
        ("detected_teams", "TEAM", 1),
        ("game_events", "BET", 20),
        ("game_events", "WONGED IN", 2),
        ("player_anomalies", "WONGING_ENTRY_ANOMALY", 2),
        ("quarantine", "empty", 1),
    ]

    warehouse = Warehouse(spark, output)
    service = SurveillanceService(RecordedBroker(catalog), catalog, warehouse, LIVE)
    teams_table = warehouse.table(DETECTED_TEAMS)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(service.run)
        try:
            wait_until(
                lambda: values(teams_table.read(), "detected_at")
                > [at(recent_offset + 59)]
            )
        finally:
            service.stop()
        future.result()
    columns = ["kind", "stored_rows"]
    assert values(service.inventory(), *columns) == values(inventory_df, *columns)


def test_new_installation_runs_without_roster_and_keeps_existing_alerts(
    spark, catalog_of, tmp_path
):
    full_catalog = catalog_of(
        wire_messages=[
            make_message(encode_frame(make_seat("new", 0, 2.0)), 0, "seat_events")
        ],
        wire_schemas=REGISTRY,
        stored_anomalies=[alert("old")],
    )
    data_dir = tmp_path / "casino"
    for table in ("wire_messages", "wire_schemas", "stored_anomalies"):
        shutil.copytree(
            f"{full_catalog.folder}/{table}.parquet", data_dir / f"{table}.parquet"
        )
    run(broker.live_broker_to_database, spark, str(data_dir), output=str(data_dir))
    assert values(Catalog(spark, str(data_dir)).anomalies, "player_id") == [
        "new",
        "old",
    ]
