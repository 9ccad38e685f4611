"""Tests for game and accounting jobs against hand-calculated results."""

import math
from decimal import Decimal

import pytest

from pitlens.plans import games
from tests.support.compare import collect_records, values
from tests.support.jobs import run
from tests.support.rows import (
    alert,
    at,
    make_bet,
    make_card,
    make_event,
    make_outcome,
    player,
)


def start(seconds: float, round_number: int, player_ids: str = "", **fields) -> dict:
    return make_event(
        "round_start",
        seconds,
        round_number=round_number,
        active_player_ids=[*player_ids],
        **fields,
    )


def test_game_summary_spans_first_round_to_next_game(spark, catalog_of):
    shuffle_fields = {"is_shuffle": True, "round_id": "x"}
    bets = [
        make_bet("Z", 9),
        make_bet("B", 10, 1.005, **shuffle_fields),
        make_bet("A", 11, 2.0, **shuffle_fields),
    ]
    data_dir = catalog_of(
        play_events=[start(10, 1, "ABC"), start(20, 2, "A"), start(40, 1)],
        bet_events=bets * 2,
        outcome_events=[make_outcome("A", 12, 10.0), make_outcome("B", 30.5, -20.0)],
        stored_anomalies=[
            alert("A", 10),
            alert("B", 30.5),
            alert("B", 31),
            alert("C", 20),
        ],
    ).folder
    previous_game, game, next_game = collect_records(
        games.game_summary(spark, data_dir).orderBy("game_no")
    )
    assert (
        previous_game["game_no"],
        previous_game["player_ids"],
        next_game["total_bets_placed"],
    ) == (0, ["Z"], 0)
    assert game == {
        "table_id": "T1",
        "game_no": 1,
        "started_at": at(10),
        "ended_at": at(30.5),
        "duration_seconds": 21,
        "num_decks": 6,
        "penetration": Decimal("0.65"),
        "table_min": 25,
        "table_max": 5000,
        "player_ids": ["A", "B"],
        "initial_player_count": 3,
        "final_player_count": 1,
        "total_hands": 2,
        "total_shuffles": 1,
        "total_bets_placed": Decimal("3.01"),
        "total_payouts": -10,
        "house_edge_realized": Decimal("0.3333"),
        "anomalies_detected": 2,
    }


def test_round_history_matches_start_by_order_and_round_number(spark, catalog_of):
    end_events = [
        make_event("round_end", 10 * n, round_number=n, round_id=f"round {n}")
        for n in (1, 2, 4)
    ]
    second_round = {"round_id": "round 2"}
    start_events = [
        start(10, 2, "AB", round_id="round 1"),
        start(20, 3, "A", **second_round),
    ]
    data_dir = catalog_of(
        play_events=[*end_events, *start_events, make_card("ACE", 12, **second_round)],
        bet_events=[
            make_bet("A", 11, 5.0, **second_round),
            make_bet("A", 11, 7.0, **second_round),
        ],
        outcome_events=[make_outcome("A", 13, -5.0, **second_round)] * 2,
    ).folder
    metric_columns = ["bettors", "cards", "total_staked", "total_payout"]
    rounds_df = games.round_history(spark, data_dir)
    assert values(
        rounds_df, "round_number", "started_at", "listed_players", *metric_columns
    ) == [
        (1, None, None, 0, 0, 0, 0),
        (2, at(10), 2, 1, 1, 12, -5),
        (4, None, None, 0, 0, 0, 0),
    ]


def test_session_stats_count_known_results_and_use_latest_bankroll(spark, catalog_of):
    results = ["win", "blackjack", "loss", "bust", "surrender", "push", "Win"]
    data_dir = catalog_of(
        outcome_events=[
            make_outcome("A", second, result=result)
            for second, result in enumerate(results)
        ],
        bet_events=[
            make_bet("A", 9, 2.675, bankroll_after=900.005),
            make_bet("stranger", 0),
        ],
        players=[player("A")],
    ).folder
    assert values(games.player_session_stats(spark, data_dir), "*") == [
        ("A", "T1", 0, 2, 3, 1, 6, 1 / 3, Decimal("2.68"), Decimal("-99.99")),
        ("stranger", "T1", 0, 0, 0, 0, 0, 0, 25, None),
    ]


def test_session_limits_are_flagged_only_when_exceeded(spark, catalog_of):
    bankrolls = {"A": 499.99, "B": 499.995, "C": 2000.004, "D": 2000.005}
    data_dir = catalog_of(
        bet_events=[
            make_bet(player_id, 0, bankroll_after=amount)
            for player_id, amount in bankrolls.items()
        ],
        players=[
            player(player_id, max_session_loss_pct=None) for player_id in bankrolls
        ],
    ).folder
    flags_df = games.session_limit_flags(spark, data_dir)
    assert values(
        flags_df, "player_id", "hit_stop_loss", "hit_win_target", "should_quit"
    ) == [
        ("A", True, False, True),
        ("B", False, False, False),
        ("C", False, False, False),
        ("D", False, True, True),
    ]


def test_reconciliation_flags_busted_double_but_not_five_cent_gap_or_new_game(
    spark, catalog_of
):
    bankrolls = [975.0, 1000.05, 950.05, 5000.0]
    data_dir = catalog_of(
        bet_events=[
            make_bet("A", second, bankroll_after=bankroll)
            for second, bankroll in enumerate(bankrolls)
        ],
        outcome_events=[make_outcome("A", 0, 25.0)],
        play_events=[start(3, 1)],
    ).folder
    discrepancies_df = games.bankroll_reconciliation(spark, data_dir).drop("event_id")
    assert values(discrepancies_df, "*") == [
        ("A", "T1", "r1", 0, Decimal("1025.05"), Decimal("975.05"), -50)
    ]


def test_settlement_joins_outcomes_within_five_minutes_after_bet(spark, catalog_of):
    payouts = {-1e-6: 1.0, 0: 10.0, 300: 100.005, 300.000001: 1000.0}
    data_dir = catalog_of(
        bet_events=[make_bet("A", 0), make_bet("B", 0)] * 2,
        outcome_events=[
            make_outcome("A", seconds, payout, round_id="r0")
            for seconds, payout in payouts.items()
        ],
    ).folder
    settlements_df = run(games.bet_settlement_stream, spark, data_dir)
    expected = [("A", 2, Decimal("110.01"), at(300)), ("B", 0, None, None)]
    assert (
        values(settlements_df, "player_id", "outcomes", "net_payout", "settled_at")
        == expected
    )


def test_theoretical_win_computes_advantage_and_luck_z_score(spark, catalog_of):
    first_bet = make_bet("A", 0, 100.0, 3.0)
    ignored_bet = make_bet("A", 1, 999.0, 9.0, round_id="r0")
    data_dir = catalog_of(
        bet_events=[
            first_bet,
            first_bet,
            ignored_bet,
            make_bet("A", 2, 200.004, -1.0),
            make_bet("B", 0, 0.0),
        ],
        outcome_events=[
            make_outcome("A", 0, 100.0),
            make_outcome("A", 0, 50.0),
            make_outcome("A", 7, 9.0),
        ],
    ).folder
    expected_z_score = pytest.approx(151 / math.sqrt(1.3 * 50_000))
    assert values(games.theoretical_win(spark, data_dir), "*") == [
        (
            "A",
            2,
            1,
            300,
            150,
            pytest.approx(-1),
            pytest.approx(-1 / 3),
            expected_z_score,
        ),
        ("B", 1, 1, 0, 0, 0, None, None),
    ]
