from pitlens.operators.feed import render_feed
from pitlens.plans import dashboard, detection, feed
from pitlens.plans.defaults import LAST_DAY
from tests.support.compare import values
from tests.support.jobs import run
from tests.support.rows import (
    alert,
    make_bet,
    make_card,
    make_event,
    make_outcome,
    player,
    make_seat,
)


def test_render_feed_formats_event_summaries(catalog_of):
    catalog = catalog_of(
        bet_events=[make_bet("A", 0, 12.5, bankroll_after=13.5)],
        outcome_events=[
            make_outcome("A", 1, 12.5, player_hand_value=20, dealer_upcard_value=18),
            make_outcome("A", 2, -12.5, "loss", player_hand_value=20),
            make_outcome("A", 3, 0.0, "push"),
        ],
        seat_events=[make_seat("A", 4, 0.25)],
        play_events=[
            make_event("unseat", 5, true_count=-0.04),
            make_event("round_start", 6, round_number=3, active_player_ids=["A", "B"]),
            make_event("round_end", 7),
            make_event("shuffle", 8),
            make_card("ACE", 9),
        ],
    )
    lines = values(render_feed(catalog.events), "event_time", "event_type", "summary")
    assert [line[1:] for line in lines] == [
        ("BET", "Bet $12  (bankroll: $14)"),
        ("OUTCOME", "WIN  +$12  (hand: 20 vs dealer: 18)"),
        ("OUTCOME", "LOSS  $-12"),
        ("OUTCOME", "PUSH  +$0"),
        ("WONGED IN", "Wonged in  (true count: 0.2)"),
        ("WONGED OUT", "Wonged out  (true count: -0.0)"),
        ("ROUND START", "Round 3 started  (2 players)"),
        ("ROUND END", None),
        ("SHUFFLE", ""),
    ]


def test_card_action_feed_formats_summaries(spark, catalog_of):
    plays = [
        make_card("ACE", 0, card_suit="SPADES", is_hidden=True, hand_value_after=21),
        make_event("action", 1, player_action="HIT", player_hand_value=12),
    ]
    lines = values(
        feed.card_action_feed(spark, catalog_of(play_events=plays).folder), "summary"
    )
    assert lines == ["ACE♠ [hole]  →  hand: 21", "HIT  (hand: 12  vs dealer: ?)"]


def test_repeated_load_is_idempotent(spark, catalog_of):
    data_dir = catalog_of(bet_events=[make_bet("A", 0)] * 2 + [make_bet("B", 0)]).folder
    report_df = feed.feed_overlap_backfill(spark, data_dir, loads=[LAST_DAY, LAST_DAY])
    expected = [(1, 3, 2, 1), (2, 3, 0, 3)]
    assert values(report_df, "load_no", "offered", "inserted", "ignored") == expected


def test_net_profit_is_null_unless_latest_event_is_bet(spark, catalog_of):
    data_dir = catalog_of(
        players=[player("settled"), player("winning")],
        stored_anomalies=[
            alert(name, anomaly_confidence="1") for name in ("settled", "winning", "?")
        ],
        bet_events=[
            make_bet(name, 0, bankroll_after=2000.0) for name in ("settled", "winning")
        ],
        outcome_events=[make_outcome("settled", 1)],
    ).folder
    ranking = dashboard.priority_blacklist(spark, data_dir).collect()
    scores = [(row.player_id, row.net_profit, row.threat_score) for row in ranking]
    assert scores == [("winning", 1000, 3), ("settled", None, 0)]


def test_dashboard_reads_job_output_from_data_directory(spark, catalog_of):
    data_dir = catalog_of(
        seat_events=[make_seat("A", 0, 2.0)], stored_anomalies=[alert("B")]
    ).folder
    run(detection.detector_suite_upsert, spark, data_dir, output=data_dir)
    run(feed.game_feed_stream, spark, data_dir, output=data_dir)
    assert values(dashboard.total_anomalies(spark, data_dir), "total_anomalies") == [2]
    tables_df = dashboard.active_tables(spark, data_dir)
    assert values(tables_df, "table_id") == ["T1"]
    assert all("/game_events/" in path for path in tables_df.inputFiles())


def test_panel_filters_are_pushed_down_to_scans(spark, small_night):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = (
        dashboard.live_game_feed(session, small_night)
        ._jdf.queryExecution()
        .executedPlan()
    )
    scans = [line for line in plan.toString().splitlines() if "_events.parquet" in line]
    assert len(scans) == 4
    for scan in scans:
        assert (
            "EqualTo(table_id,TABLE_000001)" in scan
            and "GreaterThanOrEqual(event_us," in scan
        )
        assert "arrived_at" not in scan
