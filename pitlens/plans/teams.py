"""Jobs that detect and analyse teams."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlens.functions.time import EPOCH, TimeRange
from pitlens.operators import coplay, network, teams
from pitlens.operators.detectors import WINDOW_DETECTORS
from pitlens.operators.relational import get_time_range
from pitlens.plans.defaults import AS_OF, NIGHT
from pitlens.rules import TEAM_RULES
from pitlens.sinks.specs import DETECTED_TEAMS, PLAYER_ANOMALIES
from pitlens.sinks.table import TableSpec
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.streaming.detectors import (
    build_anomaly_store,
    build_betting_job,
    wonging_job,
)
from pitlens.streaming.feed import build_feed_job
from pitlens.streaming.job import BACKLOG, Mode, StreamOptions
from pitlens.streaming.runner import StreamRunner
from pitlens.streaming.team_service import (
    TeamService,
    build_point_in_time_loader,
    build_warehouse_loader,
    upsert_teams,
)
from pitlens.streaming.teams import (
    LIVE_TEAMS,
    PLAYER_CORRELATIONS,
    TeamTracker,
    build_pair_correlation_job,
)

TEAM_HISTORY = TableSpec(
    "team_history",
    {
        "detected_team_id": "string",
        "member_count": "int",
        "team_correlation": "decimal(3,2)",
        "player_ids": "array<string>",
        "detected_at": "timestamp",
        "first_detected_at": "timestamp",
        "runs_detected": "int",
    },
    ("detected_team_id",),
    merge=lambda: {
        "first_detected_at": F.min("first_detected_at"),
        "runs_detected": F.sum("runs_detected"),
    },
)


def team_detection_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert teams of recently flagged players who frequently share rounds into the team table."""
    catalog = Catalog(spark, data_dir)
    teams_table = Warehouse.at(spark, output).table(
        DETECTED_TEAMS, seed=catalog.read_or_empty("stored_teams")
    )
    upsert_teams(teams_table, catalog.anomalies, catalog.bets, catalog.players, as_of)
    return teams_table.read()


def teams_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the detector and feed jobs, then run team detection on their output tables.

    In live mode, team detection runs alongside them every 30 minutes and uses wall-clock time
    instead of ``as_of``.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    anomalies_table = warehouse.table(
        PLAYER_ANOMALIES, seed=catalog.read_or_empty("stored_anomalies")
    )
    teams_table = warehouse.table(
        DETECTED_TEAMS, seed=catalog.read_or_empty("stored_teams")
    )
    load_inputs = build_warehouse_loader(warehouse, catalog)
    is_live = options.mode is Mode.LIVE
    anomaly_store = build_anomaly_store(anomalies_table, None if is_live else as_of)
    jobs = [
        build_betting_job("suite_betting", WINDOW_DETECTORS, anomaly_store),
        wonging_job(anomaly_store).prefixed("suite"),
        build_feed_job(warehouse),
    ]
    if is_live:
        jobs.append(
            TeamService(warehouse, teams_table, load_inputs).timer().prefixed("suite")
        )
    StreamRunner(catalog, warehouse, options).run(*jobs)
    as_of = datetime.now(UTC) if is_live else as_of
    upsert_teams(teams_table, *load_inputs(as_of), as_of)
    return teams_table.read()


def team_job_service(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    during: TimeRange = NIGHT,
) -> DataFrame:
    """Run standalone team detection on incoming alerts and bets every 30 minutes, logging each run.

    Live mode runs on wall-clock time until stopped. Other modes replay the schedule over
    ``during``, and each run reads a point-in-time view of the data.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    teams_table = warehouse.table(
        DETECTED_TEAMS, seed=catalog.read_or_empty("stored_teams")
    )
    service = TeamService(warehouse, teams_table, build_point_in_time_loader(catalog))
    if options.mode is Mode.LIVE:
        StreamRunner(catalog, warehouse, options).run(service.timer())
    else:
        service.replay(during)
    return service.run_log()


def team_detection_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    during: TimeRange = NIGHT,
) -> DataFrame:
    """Backfill the scheduled team detection runs in ``during`` that are not yet in the table.

    Runs are scheduled on the hour and half hour after the range's start. The table's latest
    ``detected_at`` is the high-water mark, so progress is always consistent with the stored counts.
    """
    catalog = Catalog(spark, data_dir)
    interval = TEAM_RULES.run_interval
    history_table = Warehouse.at(spark, output).table(TEAM_HISTORY)
    processed_range = (
        get_time_range(history_table.read(), "detected_at")
        if history_table.exists()
        else None
    )
    resume_after = (
        max(processed_range.end, during.start) if processed_range else during.start
    )
    pending_range = TimeRange(
        resume_after - (resume_after - EPOCH) % interval + interval, during.end
    )
    if pending_range.start <= pending_range.end:
        detected_df = teams.detect_scheduled_teams(
            catalog.anomalies, catalog.bets, pending_range
        )
        history_table.upsert(teams.team_history(detected_df))
    return history_table.read()


def team_detection_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
) -> DataFrame:
    """Update suspected teams directly from the bet and seat streams."""
    warehouse = Warehouse.at(spark, output)
    tracker = TeamTracker(warehouse)
    runner = StreamRunner(Catalog(spark, data_dir), warehouse, options)
    if options.mode is Mode.LIVE:
        runner.run(*tracker.flag_jobs(), tracker.presence_job())
    else:
        # Process all flags first so that teams are computed only once for the backlog.
        runner.run(*tracker.flag_jobs())
        runner.run(tracker.presence_job())
    return warehouse.table(LIVE_TEAMS).read()


def pair_correlation_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
) -> DataFrame:
    """Track the stake correlation of each player pair over their shared rounds."""
    warehouse = Warehouse.at(spark, output)
    StreamRunner(Catalog(spark, data_dir), warehouse, options).run(
        build_pair_correlation_job(warehouse)
    )
    return warehouse.table(PLAYER_CORRELATIONS).read()


def team_components(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Group flagged co-players into disjoint teams using connected components."""
    catalog = Catalog(spark, data_dir)
    return teams.build_connected_teams(
        teams.build_flagged_links(catalog.anomalies, catalog.bets, as_of)
    )


def team_communities(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect communities among flagged co-players, leaving solo counters ungrouped."""
    catalog = Catalog(spark, data_dir)
    return network.detect_team_communities(
        catalog.bets, teams.flagged_players(catalog.anomalies, as_of)
    )


def hops_to_flagged(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each player's hop count to the nearest flagged player in the co-play graph."""
    catalog = Catalog(spark, data_dir)
    return network.compute_hops_to_flagged(
        catalog.bets, teams.flagged_players(catalog.anomalies, as_of)
    )


def suspicion_rank(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Score suspicion with personalised PageRank on the co-play graph, seeded by flagged players."""
    catalog = Catalog(spark, data_dir)
    return network.compute_suspicion_rank(
        catalog.bets, teams.flagged_players(catalog.anomalies, as_of)
    )


def coplay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all player pairs, flagged or not, that frequently bet in the same rounds."""
    return coplay.find_coplay_pairs(Catalog(spark, data_dir).bets)


def spotter_call_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-flat bettors who are at the table when another player enters at a favourable count."""
    catalog = Catalog(spark, data_dir)
    return network.detect_spotter_call_ins(catalog.seats, catalog.bets)


def suspected_team_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total stakes and winnings for each stored suspected team."""
    catalog = Catalog(spark, data_dir)
    return teams.compute_team_profit(catalog.teams, catalog.bets, catalog.outcomes)
