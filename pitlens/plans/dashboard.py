"""Queries for the surveillance dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitlens.functions.time import HOUR, TimeRange
from pitlens.operators import dashboard
from pitlens.operators.detectors import detect_alerts
from pitlens.operators.feed import as_events
from pitlens.operators.relational import union_all
from pitlens.plans.defaults import AS_OF, FIRST_TABLE, LAST_DAY
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.storage import materialize
from pitlens.streaming.job import BACKLOG, Mode, StreamOptions
from pitlens.streaming.runner import StreamRunner
from pitlens.streaming.state import (
    PLAYER_STATE,
    DashboardMetrics,
    player_state_to_events,
)


def _get_headline_figures(
    spark: SparkSession, data_dir: str, during: TimeRange
) -> DataFrame:
    return dashboard.compute_kpis(Catalog(spark, data_dir).anomalies_during(during))


def total_anomalies(
    spark: SparkSession, data_dir: str, *, during: TimeRange = LAST_DAY
) -> DataFrame:
    """Count the alerts raised in the time range."""
    return _get_headline_figures(spark, data_dir, during).select("total_anomalies")


def unique_flagged_players(
    spark: SparkSession, data_dir: str, *, during: TimeRange = LAST_DAY
) -> DataFrame:
    """Count the distinct players flagged in the time range."""
    return _get_headline_figures(spark, data_dir, during).select("unique_players")


def high_confidence_alerts(
    spark: SparkSession, data_dir: str, *, during: TimeRange = LAST_DAY
) -> DataFrame:
    """Count the alerts in the time range with confidence above 0.80."""
    return _get_headline_figures(spark, data_dir, during).select("high_confidence")


def avg_confidence(
    spark: SparkSession, data_dir: str, *, during: TimeRange = LAST_DAY
) -> DataFrame:
    """Return the mean alert confidence in the time range, as a percentage."""
    return _get_headline_figures(spark, data_dir, during).select("avg_confidence")


def anomalies_by_type(
    spark: SparkSession, data_dir: str, *, during: TimeRange = LAST_DAY
) -> DataFrame:
    """Count the alerts per detector in the time range."""
    return _get_headline_figures(spark, data_dir, during).select(
        *dashboard.PANEL_COLUMNS.values()
    )


def dashboard_figures_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    during: TimeRange = LAST_DAY,
) -> DataFrame:
    """Maintain a consistent snapshot of all dashboard KPIs as alerts arrive.

    Counted alerts are never retracted, so use a new ``output`` for a different time range.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    metrics = DashboardMetrics(warehouse, catalog, during)
    jobs = [] if metrics.follow_alert_table() else [metrics.alert_stream_job()]
    if options.mode is Mode.LIVE:
        jobs.append(metrics.alert_table_job())
    if jobs:
        StreamRunner(catalog, warehouse, options).run(*jobs)
    return metrics.table.read()


def detection_accuracy(
    spark: SparkSession, data_dir: str, *, during: TimeRange = LAST_DAY
) -> DataFrame:
    """Compute the percentage of each detector's alerts matching the player's ground-truth role."""
    catalog = Catalog(spark, data_dir)
    return dashboard.compute_detection_accuracy(
        catalog.anomalies_during(during), catalog.players
    )


def live_game_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    table_id: str = FIRST_TABLE,
    during: TimeRange = LAST_DAY,
) -> DataFrame:
    """Return one gaming table's feed, newest first, enriched with player names."""
    catalog = Catalog(spark, data_dir)
    return dashboard.get_table_feed(catalog.feed(during), catalog.players, table_id)


def active_tables(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the gaming tables with feed activity in the last hour."""
    return dashboard.get_active_tables(
        Catalog(spark, data_dir).feed(TimeRange(start=as_of - HOUR))
    )


def detected_teams_view(
    spark: SparkSession, data_dir: str, *, during: TimeRange = LAST_DAY
) -> DataFrame:
    """Return teams last detected in the time range, with members and ground-truth team names."""
    return dashboard.build_teams_panel(Catalog(spark, data_dir).teams, during)


def priority_blacklist(
    spark: SparkSession, data_dir: str, *, during: TimeRange = LAST_DAY
) -> DataFrame:
    """Rank the players flagged in the time range by confidence, alert count and profit.

    Avoids scanning events if the ``player_state_stream`` table exists in the data directory.
    """
    catalog = Catalog(spark, data_dir)
    alerts = catalog.anomalies_during(during)
    state_table = catalog.stored(PLAYER_STATE)
    player_events = (
        player_state_to_events(state_table.read())
        if state_table
        else as_events(catalog.feed())
    )
    return dashboard.rank_threats(alerts, catalog.players, player_events)


def watchlist_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threat ranking from raw events, using each player's last known bankroll."""
    catalog = Catalog(spark, data_dir)
    alerts = materialize(detect_alerts(catalog.bets, catalog.seats))
    return dashboard.rank_threats(
        alerts, catalog.players, union_all(catalog.bets, catalog.outcomes)
    )
