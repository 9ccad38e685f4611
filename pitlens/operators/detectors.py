"""The three advantage-play detectors, for both batch and streaming input.

Each returns *findings*: ``player_id``, ``table_id``, ``anomaly_type``, ``anomaly_detected_at``,
``anomaly_confidence`` and the detector's ``score``. An *alert* is the highest-scoring finding per
player, anomaly type and detection time, across all gaming tables.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from pitlens.functions.stats import exceeds_threshold
from pitlens.functions.time import event_second, utc_date
from pitlens.operators.relational import deduplicate_events, union_all
from pitlens.operators.windows import (
    PANES_PER_WINDOW,
    pane_end,
    pane_index,
    sliding_correlation,
)
from pitlens.rules import (
    CARD_COUNTING,
    DETECTOR_RULES,
    HIGH_BET_SPREAD,
    METRIC_COLUMNS,
    WONGING_ENTRY,
    DetectorRules,
)

ALERT_KEY = ("player_id", "anomaly_type", "anomaly_detected_at")
WINDOW_DETECTORS = (CARD_COUNTING, HIGH_BET_SPREAD)


def filter_bets_with_count(bets: DataFrame) -> DataFrame:
    """Exclude bets placed right after a deck shuffle, when there is no card count to follow."""
    return bets.where(~col("is_shuffle"))


def compute_bet_window_stats(bets: DataFrame) -> DataFrame:
    """Compute betting statistics per player, gaming table and sliding window."""
    keys = ["player_id", "table_id"]
    return sliding_correlation(
        filter_bets_with_count(bets), keys, "bet_amount", "true_count"
    ).select(
        *keys,
        "window_start",
        "window_end",
        col("size").alias("hand_count"),
        col("min_x").alias("min_bet"),
        col("max_x").alias("max_bet"),
        col("mean_x").alias("mean_bet"),
        try_divide("max_x", "min_x").alias("bet_spread"),
        col("correlation").alias("count_corr"),
    )


def window_verdicts(rules: DetectorRules = DETECTOR_RULES) -> dict[str, Column]:
    """Build each window detector's verdict on ``compute_bet_window_stats`` rows; null if unflagged.

    A card counter's bets correlate with the true count and range far above their minimum bet.
    """
    hand_count = col("hand_count")
    corr = col("count_corr")
    spread = col("bet_spread")
    is_counting = (hand_count >= rules.counting_min_hands) & exceeds_threshold(
        corr, rules.counting_threshold
    )
    counting_confidence = (
        corr - rules.counting_threshold
    ) / rules.counting_confidence_span
    is_high_spread = (hand_count >= rules.spread_min_hands) & (
        spread >= rules.spread_threshold
    )
    spread_confidence = spread / rules.spread_full_confidence
    return {
        CARD_COUNTING: when(
            is_counting, _build_verdict(CARD_COUNTING, corr, counting_confidence)
        ),
        HIGH_BET_SPREAD: when(
            is_high_spread, _build_verdict(HIGH_BET_SPREAD, spread, spread_confidence)
        ),
    }


def detect_betting_anomalies(
    bets: DataFrame,
    anomaly_types: tuple[str, ...] = WINDOW_DETECTORS,
    rules: DetectorRules = DETECTOR_RULES,
) -> DataFrame:
    """Return card-counting and bet-spread findings, computed from one shared aggregation."""
    verdicts = window_verdicts(rules)
    verdict = explode(
        array(*(verdicts[anomaly_type] for anomaly_type in anomaly_types))
    )
    scored = compute_bet_window_stats(bets).withColumn("verdict", verdict)
    return _select_findings(scored.where(col("verdict").isNotNull()), col("window_end"))


def detect_wonging(
    seats: DataFrame, rules: DetectorRules = DETECTOR_RULES
) -> DataFrame:
    """Return one finding for each seat event at a favourable true count."""
    true_count = col("true_count")
    verdict = _build_verdict(
        WONGING_ENTRY, true_count, true_count / rules.wonging_full_confidence
    )
    scored = seats.where(true_count >= rules.favourable_count).withColumn(
        "verdict", verdict
    )
    return _select_findings(scored, event_second())


def _build_verdict(anomaly_type: str, score: Column, confidence: Column) -> Column:
    return struct(
        lit(anomaly_type).alias("anomaly_type"),
        least(confidence, lit(1.0)).alias("anomaly_confidence"),
        score.alias("score"),
    )


def _select_findings(scored: DataFrame, detected_at: Column) -> DataFrame:
    return scored.select(
        "player_id",
        "table_id",
        "verdict.anomaly_type",
        detected_at.alias("anomaly_detected_at"),
        "verdict.anomaly_confidence",
        "verdict.score",
    )


def keep_top_findings(
    findings: DataFrame, key: tuple[str, ...] = ALERT_KEY
) -> DataFrame:
    """Keep the highest-scoring finding per key. Confidence is non-decreasing in the score."""
    return findings.groupBy(*key).agg(
        F.max("anomaly_confidence").alias("anomaly_confidence"),
        F.max("score").alias("score"),
    )


def detect_alerts(
    bets: DataFrame, seats: DataFrame, rules: DetectorRules = DETECTOR_RULES
) -> DataFrame:
    """Compute in batch the alerts that the three streaming detectors raise on these events."""
    return keep_top_findings(
        union_all(
            detect_betting_anomalies(bets, rules=rules), detect_wonging(seats, rules)
        )
    )


def backfill_findings(
    bets: DataFrame, seats: DataFrame, rules: DetectorRules = DETECTOR_RULES
) -> DataFrame:
    """Compute findings per gaming table from historical data, deduplicating redelivered events."""
    columns = (
        "player_id",
        "table_id",
        "event_us",
        "bet_amount",
        "true_count",
        "is_shuffle",
    )
    findings = union_all(
        detect_betting_anomalies(deduplicate_events(bets, *columns), rules=rules),
        detect_wonging(seats, rules),
    )
    return keep_top_findings(findings, (*ALERT_KEY, "table_id"))


def get_covered_dates(bets: DataFrame, seats: DataFrame) -> list[date]:
    """Return the possible UTC detection dates for findings on these events."""
    first_pane = pane_index(col("event_us"))
    window_ends = array(
        pane_end(first_pane), pane_end(first_pane + PANES_PER_WINDOW - 1)
    )
    detection_times = bets.select(explode(window_ends).alias("at")).union(
        seats.select(event_second())
    )
    return [
        day for (day,) in detection_times.select(utc_date("at")).distinct().collect()
    ]


def with_named_score(alerts: DataFrame, anomaly_type: str) -> DataFrame:
    """Return one detector's alerts, with the score aliased to its metric column names."""
    return alerts.where(col("anomaly_type") == anomaly_type).select(
        *ALERT_KEY,
        "anomaly_confidence",
        *(col("score").alias(name) for name in METRIC_COLUMNS[anomaly_type]),
    )


def to_anomaly_rows(alerts: DataFrame, created_at: datetime | None = None) -> DataFrame:
    """Convert alerts to the anomaly table's wide schema, where each type populates its own metrics."""
    metrics = {
        name: when(col("anomaly_type") == anomaly_type, col("score"))
        for anomaly_type, names in METRIC_COLUMNS.items()
        for name in names
    }
    created_at_col = current_timestamp() if created_at is None else lit(created_at)
    return alerts.withColumns({**metrics, "created_at": created_at_col})
