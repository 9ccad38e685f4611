"""Tests for casework and stream monitoring jobs against hand-calculated results."""

from decimal import Decimal

from pitlens.functions.time import from_epoch_micros
from pitlens.plans import broker, casework, monitoring
from pitlens.rules import CARD_COUNTING, HIGH_BET_SPREAD, WONGING_ENTRY
from tests.support.compare import values
from tests.support.jobs import run
from tests.support.plain_avro import make_message
from tests.support.rows import alert, at, make_bet, make_outcome, player, make_seat


def make_arrival_fields(seconds: float) -> dict:
    return {"arrived_at": from_epoch_micros(at(seconds))}


def test_alert_episode_ends_when_gap_exceeds_thirty_minutes(spark, catalog_of):
    alerts = [
        alert("A", 0, anomaly_confidence="0.50"),
        alert("A", 1800),
        alert("A", 1801),
    ]
    data_dir = catalog_of(stored_anomalies=[*alerts, alert("A", 3602)]).folder
    assert values(casework.alert_episodes(spark, data_dir), "*") == [
        ("A", CARD_COUNTING, at(0), at(1801), 3, Decimal("0.9"), at(1800)),
        ("A", CARD_COUNTING, at(3602), at(3602), 1, Decimal("0.9"), at(3602)),
    ]


def test_activity_is_split_at_first_alert_and_recall_includes_every_role(
    spark, catalog_of
):
    data_dir = catalog_of(
        seat_events=[
            make_seat("A", 10.5, 1.0),
            make_seat("A", 50, 2.0),
            make_seat("B", 0, 0.99),
        ],
        bet_events=[make_bet("A", 3), make_bet("A", 10), make_bet("C", 0)],
        outcome_events=[make_outcome("A", 9, 5.0), make_outcome("A", 10, 70.0)],
        players=[player(player_id, "advantage") for player_id in "ABD"],
    ).folder
    first_alerts_df = casework.time_to_first_alert(spark, data_dir)
    assert values(first_alerts_df, "*") == [
        ("A", at(3), at(10), WONGING_ENTRY, 1, 5, 70)
    ]
    assert values(casework.detector_recall(spark, data_dir), "*") == [
        (CARD_COUNTING, "advantage", 2, 0, 0, 0),
        (CARD_COUNTING, "unknown", 1, 0, 0, 0),
        (HIGH_BET_SPREAD, "advantage", 2, 0, 0, 0),
        (HIGH_BET_SPREAD, "unknown", 1, 0, 0, 0),
        (WONGING_ENTRY, "advantage", 2, 1, 2, 0.5),
        (WONGING_ENTRY, "unknown", 1, 0, 0, 0),
    ]


def test_entry_warning_counts_alerts_in_two_hour_lookback(spark, catalog_of):
    data_dir = catalog_of(
        seat_events=[make_seat("A", 0, 0.0), make_seat("B", 0, 0.0)],
        stored_anomalies=[
            alert("A", -7201),
            alert("A", -7200),
            alert("A", 0),
            alert("B", 0),
        ],
    ).folder
    warnings_df = run(casework.flagged_player_entry_stream, spark, data_dir)
    assert values(warnings_df, "player_id", "prior_alerts", "last_alert_at") == [
        ("A", 1, at(-7200))
    ]


def test_higher_min_hands_trades_recall_for_precision(spark, catalog_of):
    hand_counts = {"counter": 20, "lucky": 10, "brief": 9}
    data_dir = catalog_of(
        bet_events=[
            make_bet(player_id, n, 25.0 + n, float(n))
            for player_id in hand_counts
            for n in range(hand_counts[player_id])
        ],
        players=[
            player("counter", "advantage"),
            player("lucky"),
            player("brief", "spotter"),
        ],
    ).folder
    sweep_df = casework.counting_threshold_sweep(spark, data_dir)
    metrics = {10: (1, 1, 1, 0.5, 0.5), 20: (1, 0, 1, 1, 0.5), 40: (0, 0, 2, None, 0)}
    expected = [
        (n, percent, *metrics[n]) for n in metrics for percent in range(30, 91, 5)
    ]
    assert values(sweep_df, "*") == expected


def test_team_recovery_matches_by_jaccard_similarity_and_breaks_ties_by_id(
    spark, catalog_of
):
    detected_teams = {"wide": [*"ABWXYZ"], "y": ["A"], "x": ["B", "B", None]}
    true_team_by_player = {"A": "crew", "B": "crew", "C": "missed", "D": None}
    data_dir = catalog_of(
        players=[
            player(player_id, team_id=team_id)
            for player_id, team_id in true_team_by_player.items()
        ],
        stored_teams=[
            {"detected_team_id": team_id, "player_ids": detected_teams[team_id]}
            for team_id in detected_teams
        ],
    ).folder
    expected = [("crew", 2, 2, "x", 1, 0.5), ("missed", 1, 0, None, 0, 0)]
    assert values(casework.team_recovery(spark, data_dir), "*") == expected


def test_throughput_counts_duplicates_and_delays_over_five_seconds(spark, catalog_of):
    bets = [make_bet("A", 0, **make_arrival_fields(5))] * 2 + [
        make_bet("A", 54, table_id="T2", **make_arrival_fields(59.5))
    ]
    throughput_df = monitoring.topic_throughput(
        spark, catalog_of(bet_events=bets).folder
    )
    assert values(throughput_df, "*") == [
        ("bet_events", at(0), 3, 2, 2, 0.05, 1, 5_500_000)
    ]


def test_late_bet_is_dropped_from_windows_closed_by_watermark(spark, catalog_of):
    bets = [make_bet("A", second) for second in range(4)] + [
        make_bet("B", 605.9, table_id="T2")
    ]
    bets += [
        make_bet("A", 5.5, 200.0, **make_arrival_fields(606)),
        make_bet("just in time", 600, **make_arrival_fields(606)),
    ]
    data_dir = catalog_of(bet_events=bets).folder
    late_bets_df = monitoring.late_bet_audit(spark, data_dir).drop("event_id")
    assert values(late_bets_df, "*") == [("T1", "A", at(5), at(600), 595, 2)]
    closed_windows = [("A", "T1", at(300 * n), 5, 1, 8, None) for n in (1, 2)]
    open_windows = [("A", "T1", at(300 * n), 5, 0, 8, 8) for n in (3, 4, 5, 6)]
    assert (
        values(monitoring.bet_spread_late_drop(spark, data_dir), "*")
        == closed_windows + open_windows
    )


def test_new_consumer_starts_after_latest_available_offset(spark, catalog_of):
    arrival_by_offset = {4: -1, 2: 9, 8: 0, 12: 1, 3: 5}
    messages = [
        make_message(b"", offset, seconds=seconds)
        for offset, seconds in arrival_by_offset.items()
    ]
    data_dir = catalog_of(wire_messages=messages * 2).folder
    offsets_df = run(
        broker.wire_start_at_latest,
        spark,
        data_dir,
        first_start=from_epoch_micros(at(0)),
    )
    assert values(offsets_df.drop("topic"), "*") == [(0, 5, 13, 2, 6), (1, 3, 4, 1, 0)]
