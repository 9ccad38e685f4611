"""Tests for player betting, seating and action metrics, using manually calculated results."""

import pytest

from pitlens.plans import players
from tests.support.compare import values
from tests.support.jobs import run
from tests.support.rows import (
    at,
    make_bet,
    make_event,
    make_action,
    make_outcome,
    player,
    make_seat,
)


def test_bet_outlier_requires_z_score_above_three_and_twenty_prior_bets(
    spark, catalog_of
):
    def make_session_bets(
        player_id: str, last_second: float, last_stake: float, stakes=(10.0, 30.0)
    ) -> list[dict]:
        return [make_bet(player_id, n, stakes[n % 2]) for n in range(20)] + [
            make_bet(player_id, last_second, last_stake)
        ]

    bets = make_session_bets("A", 1800, 51.0) + make_session_bets(
        "on the line", 1800, 50.0
    )
    bets += make_session_bets("too late", 1800.5, 999.0) + make_session_bets(
        "flat", 30, 999.0, (25.1, 25.1)
    )
    outliers_df = players.bet_z_scores(spark, catalog_of(bet_events=bets).folder).drop(
        "event_id"
    )
    assert values(outliers_df, "*") == [pytest.approx(("A", "T1", 51, 20, 20, 10, 3.1))]


def test_stake_changes_are_counted_within_each_window(spark, catalog_of):
    stake_count_pairs = [(99, 0), (10, 0), (10, 1), (20, 2), (10, 3), (5, 0)]
    bets = [
        make_bet("A", n - 1, float(stake), float(count))
        for n, (stake, count) in enumerate(stake_count_pairs)
    ]
    rates_df = players.bet_change_rate(spark, catalog_of(bet_events=bets).folder)
    windows_with_first_bet = [
        ("A", "T1", at(300 * i), 6, 4, 2, 0.8) for i in range(1, 6)
    ]
    assert values(rates_df, "*") == [
        *windows_with_first_bet,
        ("A", "T1", at(1800), 5, 3, 2, 0.75),
    ]


def test_ramp_adherence_compares_stakes_with_registered_ramp(spark, catalog_of):
    on_ramp_bets = [
        make_bet("A", 0, 50.0, -4.0),
        make_bet("A", 1, 25.0, 2.5),
        make_bet("A", 2, 200.0, 9.0),
    ]
    all_in_bet = make_bet("A", 3, 60.0, 3.0, bankroll_after=0.0)
    data_dir = catalog_of(
        bet_events=[
            *on_ramp_bets,
            all_in_bet,
            make_bet("A", 4, 50.01, 1.0),
            make_bet("A", 5, 24.0, 1.0),
            make_bet("B", 0),
        ],
        players=[player("A", bet_spread='{"1": 2, "3": 8}'), player("B")],
    ).folder
    assert values(players.bet_ramp_adherence(spark, data_dir), "*") == [
        ("A", 6, 4, 1, 1, 1)
    ]


def test_ramp_fit_requires_twenty_bets(spark, catalog_of):
    bets = [make_bet("A", n, 25.0 * (1 + 2 * n), float(n)) for n in range(20)]
    bets += [make_bet("flat", n, 50.0, float(n)) for n in range(20)] + [
        make_bet("few", n) for n in range(19)
    ]
    fits = values(players.bet_ramp_fit(spark, catalog_of(bet_events=bets).folder), "*")
    assert fits == [
        pytest.approx(("A", 20, 2, 1, 1)),
        pytest.approx(("flat", 20, 0, 2, None)),
    ]


def test_edge_is_grouped_by_true_count_rounded_half_even(spark, catalog_of):
    data_dir = catalog_of(
        bet_events=[
            make_bet("A", 0, 10.0, 1.5),
            make_bet("A", 1, 30.0, 2.5),
            make_bet("B", 2, 0.0, -0.5),
        ],
        outcome_events=[make_outcome("A", 0, 10.0), make_outcome("A", 9, 500.0)],
        players=[player("A")],
    ).folder
    expected = [("casual", 2, 2, 1, 40, 10, 25), ("unknown", 0, 1, 1, 0, 0, None)]
    assert values(players.edge_by_true_count(spark, data_dir), "*") == expected


def test_seat_session_ends_at_next_unseat_and_entries_are_aggregated(spark, catalog_of):
    unseat_events = [
        make_event("unseat", second, player_id="A", true_count=-1.0)
        for second in (20, 30)
    ]
    data_dir = catalog_of(
        seat_events=[make_seat("A", 0, 0.5), make_seat("A", 10, 1.0)] * 2,
        play_events=[
            *unseat_events,
            make_event("round_start", 0, active_player_ids=["A", "A", None]),
        ],
        bet_events=[make_bet("A", second) for second in (9, 10, 19, 20)],
    ).folder
    assert values(players.seat_stints(spark, data_dir).drop("event_id"), "*") == [
        ("A", "T1", at(0), None, 0.5, None, None, None),
        ("A", "T1", at(10), at(20), 1.0, -1.0, 2, 50),
    ]
    consistency_df = players.wonging_consistency(spark, data_dir)
    assert values(consistency_df, "*") == [("A", 2, 1, 0.5, 0.75, 2, -1, 1)]


def test_most_common_action_tie_is_broken_by_sort_order(spark, catalog_of):
    plays = [
        make_action("HIT", 0, 16),
        make_action("STAND", 0, 16, player_id="B", true_count=1.0),
    ]
    deviation_df = players.action_deviation(spark, catalog_of(play_events=plays).folder)
    assert values(deviation_df, "*") == [("A", 1, 0, 0, 0, 0), ("B", 1, 1, 1, 1, 1)]


def test_player_state_keeps_bankroll_from_latest_bet(spark, catalog_of):
    data_dir = catalog_of(
        bet_events=[make_bet("A", 5, bankroll_after=7.5), make_bet("A", 1)],
        seat_events=[make_seat("A", 8, 0.0, table_id="T2")],
        play_events=[make_action("HIT", 9, 12)],
    ).folder
    state_df = run(players.player_state_stream, spark, data_dir)
    assert values(state_df, "*") == [("A", "T2", "seat", at(8), 7.5, at(5))]


def test_gap_over_five_minutes_ends_betting_session(spark, catalog_of):
    bets = [
        make_bet("A", 0, 10.0),
        make_bet("A", 300, 40.0),
        make_bet("A", 600.000001, is_shuffle=True),
    ]
    sessions_df = run(
        players.betting_sessions_stream, spark, catalog_of(bet_events=bets * 2).folder
    )
    assert values(sessions_df, "*") == [
        ("A", "T1", at(0), at(300), 2, 50, 4),
        ("A", "T1", at(600.000001), at(600.000001), 1, 25, None),
    ]
