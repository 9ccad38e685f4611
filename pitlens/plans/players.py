"""Jobs that analyse each player's betting, seating and playing behaviour."""

from pyspark.sql import DataFrame, SparkSession

from pitlens.operators import betting, conduct, roster
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.streaming.floor import BETTING_SESSIONS, build_betting_sessions_job
from pitlens.streaming.job import BACKLOG, StreamOptions
from pitlens.streaming.runner import StreamRunner
from pitlens.streaming.state import PLAYER_STATE, build_player_state_job


def bet_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bets more than three standard deviations above the player's rolling mean."""
    return betting.find_bet_outliers(Catalog(spark, data_dir).bets)


def bet_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a player's stake changes per window, and how often it follows the count."""
    return betting.compute_bet_change_rate(Catalog(spark, data_dir).bets)


def bet_ramp_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's bets with the expected stakes from their registered bet ramp."""
    catalog = Catalog(spark, data_dir)
    profiles_df = roster.filter_valid_profiles(
        roster.validate_profiles(catalog.players)
    )
    return betting.compute_ramp_adherence(
        catalog.bets, profiles_df, catalog.gaming_tables
    )


def bet_ramp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-player linear regression of stake, in table minimums, on true count."""
    catalog = Catalog(spark, data_dir)
    return betting.fit_bet_ramps(catalog.bets, catalog.gaming_tables)


def edge_by_true_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stakes and returns by player role and true count."""
    catalog = Catalog(spark, data_dir)
    return betting.compute_edge_by_true_count(
        catalog.bets, catalog.outcomes, catalog.players
    )


def approx_bet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate stake quantiles for each gaming table."""
    return betting.compute_stake_quantiles(Catalog(spark, data_dir).bets)


def seat_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair seat and unseat events into sessions with entry and exit true counts and bet totals."""
    catalog = Catalog(spark, data_dir)
    return conduct.build_seat_sessions(catalog.seats, catalog.plays, catalog.bets)


def wonging_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently each player enters at a high true count and exits at a low one."""
    catalog = Catalog(spark, data_dir)
    return conduct.compute_wonging_consistency(catalog.seats, catalog.plays)


def action_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate playing skill by how often each player deviates from the most common action."""
    return conduct.compute_action_deviation(Catalog(spark, data_dir).plays)


def player_state_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG
) -> DataFrame:
    """Maintain each player's current gaming table, latest event and last known bankroll."""
    warehouse = Warehouse.at(spark, output)
    StreamRunner(Catalog(spark, data_dir), warehouse, options).run(
        build_player_state_job(warehouse)
    )
    return warehouse.table(PLAYER_STATE).read()


def betting_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG
) -> DataFrame:
    """Compute bet spread over inactivity-based session windows instead of fixed windows."""
    warehouse = Warehouse.at(spark, output)
    StreamRunner(Catalog(spark, data_dir), warehouse, options).run(
        build_betting_sessions_job(warehouse)
    )
    return warehouse.table(BETTING_SESSIONS).read()
