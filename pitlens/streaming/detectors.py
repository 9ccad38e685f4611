"""Streaming jobs for the card-counting, bet-spread and wonging detectors."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from pitlens.operators.detectors import (
    WINDOW_DETECTORS,
    to_anomaly_rows,
    detect_betting_anomalies,
    keep_top_findings,
    detect_wonging,
)
from pitlens.rules import (
    CARD_COUNTING,
    DETECTOR_RULES,
    HIGH_BET_SPREAD,
    WONGING_ENTRY,
    DetectorRules,
)
from pitlens.schemas import MESSAGE_KEY
from pitlens.sinks.table import Table
from pitlens.sources.broker import WireSource
from pitlens.streaming.job import Inputs, StreamJob, deduplicate_per_window

# Callback that upserts one micro-batch of alerts, unique by key, into a sink.
AlertStore = Callable[[DataFrame], object]

# Columns that the detectors require to be non-null.
SEAT_COLUMNS = ["event_us", "table_id", "player_id", "true_count"]
BET_COLUMNS = [*SEAT_COLUMNS, "bet_amount", "is_shuffle"]


def build_betting_job(
    name: str,
    anomaly_types: tuple[str, ...],
    store: AlertStore,
    rules: DetectorRules = DETECTOR_RULES,
    dedup_keys: Sequence[str] = (),
) -> StreamJob:
    """Build a job that runs one or both window detectors on shared state.

    Each window is evaluated once, when it closes. Identical bets are counted separately unless
    ``dedup_keys`` is given and they also match on those columns.
    """

    def build_plan(inputs: Inputs) -> DataFrame:
        bets = inputs.table("bet_events").select(*dedup_keys, *BET_COLUMNS).dropna()
        watermarked = inputs.watermarked(bets)
        return detect_betting_anomalies(
            deduplicate_per_window(watermarked) if dedup_keys else watermarked,
            anomaly_types,
            rules,
        )

    return StreamJob(
        name, build_plan, lambda findings: store(keep_top_findings(findings))
    )


def card_counting_job(
    store: AlertStore, rules: DetectorRules = DETECTOR_RULES
) -> StreamJob:
    """Build a job that runs only the card-counting detector."""
    return build_betting_job("card_counting", (CARD_COUNTING,), store, rules)


def bet_spread_job(
    store: AlertStore, rules: DetectorRules = DETECTOR_RULES
) -> StreamJob:
    """Build a job that runs only the bet-spread detector."""
    return build_betting_job("bet_spread", (HIGH_BET_SPREAD,), store, rules)


def wonging_job(store: AlertStore, rules: DetectorRules = DETECTOR_RULES) -> StreamJob:
    """Build the wonging detector job. It is stateless, so seat events are never dropped as late."""

    def build_plan(inputs: Inputs) -> DataFrame:
        return detect_wonging(
            inputs.table("seat_events").select(SEAT_COLUMNS).dropna(), rules
        )

    return StreamJob(
        "wonging", build_plan, lambda findings: store(keep_top_findings(findings))
    )


DETECTOR_JOBS = {
    CARD_COUNTING: card_counting_job,
    HIGH_BET_SPREAD: bet_spread_job,
    WONGING_ENTRY: wonging_job,
}


def build_broker_detector_jobs(
    broker: WireSource, store: AlertStore, rules: DetectorRules = DETECTOR_RULES
) -> list[StreamJob]:
    """Build broker jobs for all three detectors, decoding each bet and counting each offset once.

    Producers register a schema before using it, so checking the registry before every
    micro-batch guarantees that the query plan includes the schema of every message.
    """
    dedup_keys = MESSAGE_KEY if broker.repeats_offsets else ()
    jobs = [
        build_betting_job("wire_betting", WINDOW_DETECTORS, store, rules, dedup_keys),
        wonging_job(store, rules).prefixed("wire"),
    ]
    return [replace(job, built_in=broker.registry_state) for job in jobs]


def build_anomaly_store(
    anomaly_table: Table, created_at: datetime | None = None
) -> AlertStore:
    """Return a callback that upserts alerts into the dashboard's anomaly table.

    New rows are timestamped with ``created_at``, which defaults to the write time.
    """
    return lambda alerts: anomaly_table.upsert(to_anomaly_rows(alerts, created_at))
