"""Detectors that avoid data loss by replaying messages received before their schema is registered."""

import logging
import threading
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pitlens import schemas
from pitlens.functions.time import (
    FULL_DATETIME_RANGE,
    DAY,
    MINUTE,
    SECOND,
    TimeRange,
    event_time,
    in_any_range,
)
from pitlens.operators import wire
from pitlens.operators.detectors import ALERT_KEY, detect_alerts
from pitlens.operators.relational import get_covering_time_ranges, union_all
from pitlens.operators.skew import skew_semi_join
from pitlens.operators.windows import WINDOW
from pitlens.rules import DETECTOR_RULES, DetectorRules
from pitlens.schemas import EVENT_FIELDS, MESSAGE_KEY, TABLE_TOPICS
from pitlens.sinks.specs import ALERTS
from pitlens.sinks.table import TableSpec
from pitlens.sinks.warehouse import Warehouse
from pitlens.storage import materialize
from pitlens.streaming.detectors import BET_COLUMNS, SEAT_COLUMNS
from pitlens.streaming.job import Inputs, StreamJob, build_timer_job

log = logging.getLogger(__name__)

_BETS = TABLE_TOPICS["bet_events"]
_SEATS = TABLE_TOPICS["seat_events"]

# A recovered message is never held again, even if it is redelivered.
HELD_MESSAGES = TableSpec(
    "held_messages",
    schemas.WIRE_MESSAGES | {"schema_id": "bigint", "is_held": "boolean"},
    MESSAGE_KEY,
    dated_by="arrived_at",
    date_column="arrival_date",
    merge=lambda: {"is_held": F.min("is_held")},
    present_if="is_held",
)

_RECORD_LOG = TableSpec(
    "detector_records",
    {name: schemas.WIRE_MESSAGES[name] for name in MESSAGE_KEY}
    | {name: EVENT_FIELDS[name] for name in BET_COLUMNS}
    | {"event_time": "timestamp", "was_held": "boolean"},
    MESSAGE_KEY,
    dated_by="event_time",
)

# Last write wins per key, since additional bets can also lower a score or retract an alert.
REVISED_ALERTS = replace(
    ALERTS, name="revised_alerts", merge=dict, present_if="score IS NOT NULL"
)


class RecoveringDetectors:
    """Keeps ``REVISED_ALERTS`` in sync with the alerts for all messages with a registered schema.

    Other messages are held with their raw payload. A recovered bet can be arbitrarily late, so its
    streaming windows may already have closed. Instead, records are appended to a log, from which
    the players and windows affected by new records are recomputed.

    Args:
        registry: returns the currently registered schemas.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        registry: Callable[[], DataFrame],
        rules: DetectorRules = DETECTOR_RULES,
    ):
        self._spark = warehouse.spark
        self._registry = registry
        self._rules = rules
        self._held = warehouse.table(HELD_MESSAGES)
        self._records = warehouse.table(_RECORD_LOG)
        self._alerts = warehouse.table(REVISED_ALERTS)
        self._judging = threading.Lock()

    def message_job(self) -> StreamJob:
        """Build a job that consumes the bet and seat topics."""

        def build_plan(inputs: Inputs) -> DataFrame:
            return inputs.table("wire_messages").where(col("topic").isin(_BETS, _SEATS))

        return StreamJob("recovering_detectors", build_plan, self._receive)

    def recovery_job(self) -> StreamJob:
        """Build a job that polls for new schemas every minute, even when no messages arrive."""
        return build_timer_job(self._spark, "schema_recovery", MINUTE, self.recover)

    def recover(self, registry: DataFrame | None = None) -> None:
        """Replay held messages whose schema is now registered, and log how many remain."""
        registry = self._registry() if registry is None else registry
        recoverable = materialize(
            skew_semi_join(self._held.read(), registry, ["schema_id"])
        )
        if recovered_count := recoverable.count():
            messages = recoverable.select(*schemas.WIRE_MESSAGES)
            self._judge(
                wire.decode_messages(messages, registry, BET_COLUMNS), was_held=True
            )
            self._held.upsert(
                recoverable.drop("msg_value").withColumn("is_held", lit(False))
            )
        log.info(
            "took up %d held messages; %d remain",
            recovered_count,
            self._held.read().count(),
        )

    def effects(self) -> DataFrame:
        """Return each alert's score without and with recovered messages, and the resulting effect."""
        baseline_alerts = self._detect(
            _deduplicate_records(self._records.read()).where("NOT was_held")
        )
        scores = [
            alerts.select(*ALERT_KEY, col("score").alias(name))
            for alerts, name in (
                (baseline_alerts, "score_before"),
                (self._alerts.read(), "score_after"),
            )
        ]
        effect = (
            when(col("score_before").isNull(), "raised")
            .when(col("score_after").isNull(), "withdrawn")
            .otherwise("kept")
        )
        return (
            scores[0]
            .join(scores[1], list(ALERT_KEY), "full")
            .withColumn("effect", effect)
        )

    def _receive(self, messages: DataFrame) -> None:
        decoded = materialize(
            wire.decode_messages(messages, self._registry(), BET_COLUMNS)
        )
        unknown_schema_messages = wire.get_failed_messages(decoded).where(
            col("reason") == "unknown_schema"
        )
        if held_count := self._held.upsert(
            unknown_schema_messages.withColumn("is_held", lit(True))
        ).count():
            log.warning("holding %d messages of unknown schema", held_count)
        self._judge(decoded, was_held=False)

    def _judge(self, decoded: DataFrame, was_held: bool) -> None:
        has_valid_timestamp = FULL_DATETIME_RANGE.widened(-DAY).contains_micros(
            col("event_us")
        )
        events = wire.filter_decoded_events(decoded).where(has_valid_timestamp)
        valid_events = union_all(
            events.where(col("topic") == _BETS).dropna(subset=BET_COLUMNS),
            events.where(col("topic") == _SEATS).dropna(subset=SEAT_COLUMNS),
        )
        valid_events = valid_events.withColumns(
            {"event_time": event_time(), "was_held": lit(was_held)}
        )
        with self._judging:
            new_records = self._records.append(valid_events)
            # Alert times range from a seat event's truncated second to the end of a bet's last window.
            event_ranges = get_covering_time_ranges(new_records, "event_time")
            if not (
                affected_ranges := [
                    TimeRange(r.start - SECOND, r.end + WINDOW) for r in event_ranges
                ]
            ):
                return
            records = self._records.read(
                *(time_range.widened(WINDOW) for time_range in affected_ranges)
            )
            current_alerts = self._detect(
                materialize(
                    _deduplicate_records(
                        skew_semi_join(records, new_records, ["player_id"])
                    )
                )
            )
            current_alerts = current_alerts.where(
                in_any_range(affected_ranges, col("anomaly_detected_at"))
            )
            stored_alerts = skew_semi_join(
                self._alerts.read(*affected_ranges), new_records, ["player_id"]
            )
            # A stored alert that is no longer detected gets a null score, which acts as a tombstone.
            self._alerts.upsert(
                current_alerts.join(
                    stored_alerts.select(*ALERT_KEY), list(ALERT_KEY), "full"
                )
            )

    def _detect(self, records: DataFrame) -> DataFrame:
        bets, seats = (
            records.where(col("topic") == topic) for topic in (_BETS, _SEATS)
        )
        return detect_alerts(bets, seats, self._rules)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return records.groupBy(*MESSAGE_KEY, *BET_COLUMNS).agg(
        F.max("was_held").alias("was_held")
    )
