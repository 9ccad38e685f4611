"""Anomaly detection jobs that raise alerts."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitlens import schemas
from pitlens.operators import detectors, wire
from pitlens.plans.defaults import AS_OF
from pitlens.rules import (
    CARD_COUNTING,
    DETECTOR_RULES,
    HIGH_BET_SPREAD,
    WONGING_ENTRY,
    DetectorRules,
)
from pitlens.sinks.specs import ALERTS, PLAYER_ANOMALIES
from pitlens.sinks.table import TableSpec
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.broker import RecordedBroker
from pitlens.sources.catalog import Catalog
from pitlens.streaming import detectors as jobs
from pitlens.streaming.job import BACKLOG, Mode, StreamOptions
from pitlens.streaming.recovery import RecoveringDetectors
from pitlens.streaming.runner import StreamRunner

FINDINGS = TableSpec(
    "findings",
    {"player_id": "string", "table_id": "string"} | ALERTS.layout,
    (*ALERTS.key, "table_id"),
    dated_by="anomaly_detected_at",
    date_column="detection_date",
)


def _run_detector(
    kind: str,
    catalog: Catalog,
    output: Output,
    options: StreamOptions,
    rules: DetectorRules,
) -> DataFrame:
    warehouse = Warehouse.at(catalog.spark, output)
    # Detectors may run as separate applications, so use one table each to avoid concurrent writes.
    alerts = warehouse.table(replace(ALERTS, name=f"{kind.lower()}_alerts"))
    StreamRunner(catalog, warehouse, options).run(
        jobs.DETECTOR_JOBS[kind](alerts.upsert, rules)
    )
    return detectors.with_named_score(alerts.read(), kind)


def card_counting_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    rules: DetectorRules = DETECTOR_RULES,
) -> DataFrame:
    """Flag players in the bet stream whose bet size correlates with the true count."""
    return _run_detector(
        CARD_COUNTING, Catalog(spark, data_dir), output, options, rules
    )


def bet_spread_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    rules: DetectorRules = DETECTOR_RULES,
) -> DataFrame:
    """Flag players in the bet stream whose largest bet is at least eight times their smallest."""
    return _run_detector(
        HIGH_BET_SPREAD, Catalog(spark, data_dir), output, options, rules
    )


def wonging_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    rules: DetectorRules = DETECTOR_RULES,
) -> DataFrame:
    """Flag players in the seat stream who join a gaming table at a favourable true count."""
    return _run_detector(
        WONGING_ENTRY, Catalog(spark, data_dir), output, options, rules
    )


def detector_suite_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    rules: DetectorRules = DETECTOR_RULES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run all three detectors concurrently and upsert their alerts into the stored alert table."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    anomalies = warehouse.table(
        PLAYER_ANOMALIES, seed=catalog.read_or_empty("stored_anomalies")
    )
    sink = jobs.build_anomaly_store(
        anomalies, None if options.mode is Mode.LIVE else as_of
    )
    runner = StreamRunner(catalog, warehouse, options)
    runner.run(
        *(
            build_job(sink, rules).prefixed("suite")
            for build_job in jobs.DETECTOR_JOBS.values()
        )
    )
    return anomalies.read().select(*schemas.ANOMALIES)


def wire_detectors_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    rules: DetectorRules = DETECTOR_RULES,
) -> DataFrame:
    """Run all three detectors directly on wire-format broker messages of any schema version."""
    warehouse = Warehouse.at(spark, output)
    alerts = warehouse.table(ALERTS)
    broker = RecordedBroker(Catalog(spark, data_dir))
    runner = StreamRunner(broker, warehouse, options)
    runner.run(*jobs.build_broker_detector_jobs(broker, alerts.upsert, rules))
    return alerts.read()


def schema_upgrade_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    rules: DetectorRules = DETECTOR_RULES,
) -> DataFrame:
    """Quarantine messages until their schema is registered, then report the alerts they change.

    A live run picks up new schemas from the registry. Recordings have no schema registration
    times, so other runs simulate the worst case: each subject has only its first version until
    all messages are consumed.
    """
    broker = RecordedBroker(Catalog(spark, data_dir))
    warehouse = Warehouse.at(spark, output)
    runner = StreamRunner(broker, warehouse, options)
    if options.mode is Mode.LIVE:
        pipeline = RecoveringDetectors(warehouse, broker.registry, rules)
        runner.run(pipeline.message_job(), pipeline.recovery_job())
    else:
        pipeline = RecoveringDetectors(
            warehouse, lambda: wire.get_initial_schemas(broker.registry()), rules
        )
        runner.run(pipeline.message_job())
    pipeline.recover(broker.registry())
    return pipeline.effects()


def bet_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detectors' betting statistics per player, gaming table and sliding window."""
    return detectors.compute_bet_window_stats(Catalog(spark, data_dir).bets)


def anomaly_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    rules: DetectorRules = DETECTOR_RULES,
) -> DataFrame:
    """Backfill all three detectors from stored events, overwriting the covered date partitions."""
    catalog = Catalog(spark, data_dir)
    findings = Warehouse.at(spark, output).table(FINDINGS)
    # Clear stale rows from covered date partitions that no longer have any findings.
    dates = (
        detectors.get_covered_dates(catalog.bets, catalog.seats)
        if findings.exists()
        else []
    )
    findings.replace_dates(
        detectors.backfill_findings(catalog.bets, catalog.seats, rules), dates
    )
    return findings.read()
