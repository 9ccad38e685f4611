"""Jobs for alert investigation and detector evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_union_agg

from pitlens.operators import alerts, evaluation
from pitlens.operators.detectors import detect_alerts
from pitlens.sinks.table import TableSpec
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.streaming.job import BACKLOG, StreamOptions
from pitlens.streaming.runner import StreamRunner
from pitlens.streaming.state import ENTRY_WARNINGS, build_entry_warning_job

PLAYER_SKETCHES = TableSpec(
    "flagged_player_sketches",
    {"hour_end": "timestamp", "players": "binary"},
    ("hour_end",),
    merge=lambda: {"players": hll_union_agg("players")},
)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive alerts from overlapping windows into episodes."""
    return alerts.sessionize_alerts(Catalog(spark, data_dir).anomalies)


def time_to_first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flagged player's time to first alert and their winnings before and after it."""
    catalog = Catalog(spark, data_dir)
    alerts_df = detect_alerts(catalog.bets, catalog.seats)
    return alerts.compute_time_to_first_alert(
        alerts_df, catalog.bets, catalog.seats, catalog.outcomes
    )


def approx_flagged_players(
    spark: SparkSession, data_dir: str, *, output: Output = None
) -> DataFrame:
    """Estimate distinct flagged players per hour and trailing day from stored HLL sketches."""
    sketches = Warehouse.at(spark, output).table(PLAYER_SKETCHES)
    sketches.upsert(
        alerts.build_hourly_player_sketches(Catalog(spark, data_dir).anomalies)
    )
    return alerts.estimate_trailing_day_players(sketches.read())


def flagged_player_entry_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG
) -> DataFrame:
    """Emit a warning as soon as a recently flagged player joins a gaming table."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    StreamRunner(catalog, warehouse, options).run(
        build_entry_warning_job(warehouse, catalog)
    )
    return warehouse.table(ENTRY_WARNINGS).read()


def detector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's recall against ground-truth player roles."""
    catalog = Catalog(spark, data_dir)
    alerts_df = detect_alerts(catalog.bets, catalog.seats)
    return evaluation.compute_detector_recall(
        alerts_df, catalog.bets, catalog.seats, catalog.players
    )


def counting_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card-counting detector's precision and recall over a grid of thresholds."""
    catalog = Catalog(spark, data_dir)
    return evaluation.sweep_counting_thresholds(catalog.bets, catalog.players)


def team_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ground-truth team to the most similar of the stored detected teams."""
    catalog = Catalog(spark, data_dir)
    return evaluation.evaluate_team_recovery(catalog.players, catalog.teams)
