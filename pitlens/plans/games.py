"""Jobs for game summaries, round history and accounting."""

from pyspark.sql import DataFrame, SparkSession

from pitlens.operators import accounts, games
from pitlens.sinks.table import TableSpec
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.streaming import floor
from pitlens.streaming.job import BACKLOG, StreamOptions
from pitlens.streaming.runner import StreamRunner

GAMES = TableSpec(
    "games",
    {
        "table_id": "string",
        "game_no": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "duration_seconds": "int",
        "num_decks": "int",
        "penetration": "decimal(3,2)",
        "table_min": "decimal(10,2)",
        "table_max": "decimal(10,2)",
        "player_ids": "array<string>",
        "initial_player_count": "int",
        "final_player_count": "int",
        "total_hands": "bigint",
        "total_shuffles": "bigint",
        "total_bets_placed": "decimal(15,2)",
        "total_payouts": "decimal(15,2)",
        "house_edge_realized": "decimal(5,4)",
        "anomalies_detected": "bigint",
    },
    ("table_id", "game_no"),
)


def game_summary(
    spark: SparkSession, data_dir: str, *, output: Output = None
) -> DataFrame:
    """Overwrite the games table with game settings, players, totals, realised edge and alerts."""
    catalog = Catalog(spark, data_dir)
    table = Warehouse.at(spark, output).table(GAMES)
    events = (catalog.bets, catalog.outcomes, catalog.seats, catalog.plays)
    table.replace_all(
        games.summarise_games(*events, catalog.gaming_tables, catalog.anomalies)
    )
    return table.read()


def round_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each round's start, end, bettors, cards, stakes and payouts from its events."""
    catalog = Catalog(spark, data_dir)
    return games.build_round_history(catalog.plays, catalog.bets, catalog.outcomes)


def player_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hands won, lost and pushed, stakes and net profit per player and game."""
    catalog = Catalog(spark, data_dir)
    return games.compute_session_stats(
        catalog.bets, catalog.outcomes, catalog.plays, catalog.players
    )


def session_limit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag players who ended a game beyond their stop-loss or win target."""
    catalog = Catalog(spark, data_dir)
    return games.flag_session_limits(
        catalog.bets, catalog.outcomes, catalog.plays, catalog.players
    )


def theoretical_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's expected and actual winnings to distinguish advantage from luck."""
    catalog = Catalog(spark, data_dir)
    return accounts.compute_theoretical_win(catalog.bets, catalog.outcomes)


def bankroll_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bankroll changes between a player's bets that have no event, such as a busted double."""
    catalog = Catalog(spark, data_dir)
    return accounts.find_bankroll_discrepancies(
        catalog.bets, catalog.outcomes, catalog.plays
    )


def house_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute house wins, losses, profit and edge per gaming table."""
    return accounts.house_pnl(Catalog(spark, data_dir).outcomes)


def house_pnl_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG
) -> DataFrame:
    """Aggregate house profit per gaming table in five-minute tumbling windows."""
    warehouse = Warehouse.at(spark, output)
    StreamRunner(Catalog(spark, data_dir), warehouse, options).run(
        floor.build_house_pnl_job(warehouse)
    )
    return warehouse.table(floor.HOUSE_PNL).read()


def bet_settlement_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG
) -> DataFrame:
    """Join each bet in the stream to its outcomes, or report it as unsettled after five minutes."""
    warehouse = Warehouse.at(spark, output)
    StreamRunner(Catalog(spark, data_dir), warehouse, options).run(
        floor.build_settlement_job(warehouse)
    )
    return warehouse.table(floor.SETTLEMENTS).read()
