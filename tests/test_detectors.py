from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest

from pitlens.operators.detectors import (
    compute_bet_window_stats,
    detect_betting_anomalies,
    detect_alerts,
)
from pitlens.plans import detection
from pitlens.rules import CARD_COUNTING, DETECTOR_RULES, HIGH_BET_SPREAD, WONGING_ENTRY
from tests.support.compare import collect_records, values
from tests.support.jobs import run
from tests.support.rows import alert, at, make_bet, make_seat


def make_card_counting_bets(player_id: str, hands: int, **fields) -> list[dict]:
    return [
        make_bet(player_id, second, 100.0 + second, float(second), **fields)
        for second in range(hands)
    ]


def make_spread_bets(
    player_id: str, min_bet: float, max_bet: float, hands: int = 5, **fields
) -> list[dict]:
    return [
        make_bet(player_id, second, min_bet if second else max_bet, **fields)
        for second in range(hands)
    ]


def get_confidence_by_player(catalog, anomaly_type: str) -> dict[str, float]:
    alerts_df = detect_alerts(catalog.bets, catalog.seats).where(
        f"anomaly_type = '{anomaly_type}'"
    )
    return dict(values(alerts_df, "player_id", "anomaly_confidence"))


def test_card_counting_requires_twenty_varying_bets_at_one_table(catalog_of):
    catalog = catalog_of(
        bet_events=make_card_counting_bets("enough", 20)
        + make_card_counting_bets("too few", 19)
        + make_card_counting_bets("after shuffles", 20, is_shuffle=True)
        + make_card_counting_bets("moved", 10)
        + make_card_counting_bets("moved", 10, table_id="T2")
        + [make_bet("flat", second, 25.1, float(second)) for second in range(25)]
    )
    alerts_df = detect_alerts(catalog.bets, catalog.seats)
    expected = [("enough", at(300 * i), 1.0) for i in range(1, 7)]
    assert (
        values(alerts_df, "player_id", "anomaly_detected_at", "anomaly_confidence")
        == expected
    )


def test_bet_spread_applies_thresholds_and_keeps_highest_scoring_table(catalog_of):
    catalog = catalog_of(
        bet_events=make_spread_bets("below", 100.0, 799.0)
        + make_spread_bets("at", 25.0, 200.0)
        + make_spread_bets("capped", 25.0, 1000.0)
        + make_spread_bets("zero", 0.0, 200.0)
        + make_spread_bets("too few", 25.0, 200.0, hands=4)
        + make_spread_bets("two tables", 10.0, 100.0)
        + make_spread_bets("two tables", 10.0, 150.0, table_id="T2")
    )
    assert get_confidence_by_player(catalog, HIGH_BET_SPREAD) == {
        "at": 0.4,
        "capped": 1.0,
        "two tables": 0.75,
    }


def test_wonging_thresholds(catalog_of):
    catalog = catalog_of(
        seat_events=[make_seat(str(count), 0.7, count) for count in (0.99, 1.0, 5.0)]
    )
    assert get_confidence_by_player(catalog, WONGING_ENTRY) == {"1.0": 0.5, "5.0": 1.0}


def test_thresholds_are_configurable(catalog_of):
    bets_df = catalog_of(bet_events=make_card_counting_bets("A", 5)).bets
    relaxed_rules = replace(DETECTOR_RULES, counting_min_hands=5)
    assert (
        values(detect_betting_anomalies(bets_df, rules=relaxed_rules), "anomaly_type")
        == [CARD_COUNTING] * 6
    )


def test_pooled_correlation_is_numerically_stable_for_near_constant_stakes(catalog_of):
    rng = np.random.default_rng(5)
    true_counts = rng.normal(size=180)
    stakes = 1e6 + true_counts + rng.normal(size=180)
    bets = [
        make_bet("A", 10 * i, *pair) for i, pair in enumerate(zip(stakes, true_counts))
    ]
    full_window_df = compute_bet_window_stats(catalog_of(bet_events=bets).bets).where(
        "hand_count = 180"
    )
    assert values(full_window_df, "count_corr") == [
        pytest.approx(np.corrcoef(stakes, true_counts)[0, 1], abs=1e-9)
    ]


def test_suite_upsert_updates_only_its_own_metrics_and_is_idempotent(
    spark, catalog_of, output
):
    existing_alert = alert(
        "A", 0, WONGING_ENTRY, wonging_score="9", count_corr="0.5", created_at=None
    )
    data_dir = catalog_of(
        seat_events=[make_seat("A", 0.5, 1.005)], stored_anomalies=[existing_alert]
    ).folder
    for _ in range(2):
        (row,) = collect_records(
            run(detection.detector_suite_upsert, spark, data_dir, output=output)
        )
        assert row["anomaly_confidence"] == Decimal("0.50")
        assert row["wonging_score"] == Decimal("1.01")
        assert (row["count_corr"], row["created_at"]) == (Decimal("0.5"), None)


def test_detector_and_suite_can_share_warehouse(spark, catalog_of, output):
    data_dir = catalog_of(seat_events=[make_seat("A", 0, 2.0)]).folder
    for job in (detection.wonging_stream, detection.detector_suite_upsert):
        assert values(run(job, spark, data_dir, output=output), "player_id") == ["A"]


def test_backfill_overwrites_only_dates_in_input(spark, catalog_of, output):
    day_offsets = [0, 86_400, 2 * 86_400]
    old_catalog = catalog_of(
        seat_events=[make_seat("old", seconds, 2.0) for seconds in day_offsets]
    )
    new_catalog = catalog_of(
        seat_events=[
            make_seat("new", day_offsets[1], 2.0),
            make_seat("harmless", day_offsets[2], 0.0),
        ]
    )
    detection.anomaly_backfill(spark, old_catalog.folder, output=output)
    stored_df = detection.anomaly_backfill(spark, new_catalog.folder, output=output)
    expected = [(at(0), "old"), (at(day_offsets[1]), "new")]
    assert values(stored_df, "anomaly_detected_at", "player_id") == expected


def test_stream_alerts_on_twenty_bets_correlated_with_true_count(spark, catalog_of):
    hand_counts = {"counter": 20, "brief": 19}
    bets = [
        make_bet(name, n, 25.0 + n, float(n))
        for name in hand_counts
        for n in range(hand_counts[name])
    ]
    bets += [make_bet("flat", n, 25.1, float(n)) for n in range(30)]
    alerts_df = run(
        detection.card_counting_stream, spark, catalog_of(bet_events=bets).folder
    )
    actual = values(
        alerts_df,
        "player_id",
        "anomaly_detected_at",
        "anomaly_confidence",
        "count_corr",
    )
    assert actual == [
        ("counter", at(300 * i), 1, pytest.approx(1)) for i in range(1, 7)
    ]
