"""ML jobs on player behaviour. Each training run saves its model to a new warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from pitlens.models import classifiers, features, unsupervised
from pitlens.operators.betting import STYLE_COLUMNS, compute_betting_styles
from pitlens.operators.neighbours import find_nearest_neighbours
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.catalog import Catalog


def _model_folder(spark: SparkSession, output: Output, name: str) -> str:
    return Warehouse.at(spark, output).export_folder(f"models/{name}")


def counter_classifier(
    spark: SparkSession, data_dir: str, *, output: Output = None
) -> DataFrame:
    """Train an advantage vs. casual player classifier using only betting and seating features."""
    catalog = Catalog(spark, data_dir)
    features_df = features.filter_regular_bettors(
        features.build_player_features(catalog.bets, catalog.seats)
    )
    model_dir = _model_folder(spark, output, "counters")
    return classifiers.score_card_counters(features_df, catalog.players, model_dir)


def role_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    max_roles: int = classifiers.MAX_ROLES,
) -> DataFrame:
    """Train a classifier that predicts a player's role from betting, seating and play features.

    The job fails if the roster has more than ``max_roles`` distinct roles, which suggests bad data.
    """
    catalog = Catalog(spark, data_dir)
    features_df = features.filter_regular_bettors(
        features.build_player_features(catalog.bets, catalog.seats)
    )
    features_df = features.with_play_features(features_df, catalog.plays)
    model_dir = _model_folder(spark, output, "roles")
    return classifiers.predict_roles(features_df, catalog.players, model_dir, max_roles)


def teammate_classifier(
    spark: SparkSession, data_dir: str, *, output: Output = None
) -> DataFrame:
    """Train a classifier that predicts whether frequent co-players are teammates."""
    catalog = Catalog(spark, data_dir)
    features_df = features.build_pair_features(catalog.bets, catalog.seats)
    model_dir = _model_folder(spark, output, "teammates")
    return classifiers.score_teammates(features_df, catalog.players, model_dir)


def betting_style_clusters(
    spark: SparkSession, data_dir: str, *, output: Output = None, styles: int = 5
) -> DataFrame:
    """Cluster players by betting style without using role labels."""
    features_df = compute_betting_styles(Catalog(spark, data_dir).bets)
    model_dir = _model_folder(spark, output, "betting_styles")
    return unsupervised.assign_clusters(features_df, STYLE_COLUMNS, styles, model_dir)


def lookalike_bettors(
    spark: SparkSession, data_dir: str, *, matches: int = 3
) -> DataFrame:
    """Find each player's nearest neighbours by betting style to detect counters using a new ID."""
    features_df = compute_betting_styles(Catalog(spark, data_dir).bets)
    return find_nearest_neighbours(features_df, "player_id", STYLE_COLUMNS, matches)


def behaviour_outlier_scores(
    spark: SparkSession, data_dir: str, *, output: Output = None
) -> DataFrame:
    """Compute outlier scores per player and window to catch anomalies the three rules miss."""
    catalog = Catalog(spark, data_dir)
    features_df = features.build_window_features(
        catalog.bets, catalog.seats, catalog.outcomes
    )
    model_dir = _model_folder(spark, output, "usual_play")
    return unsupervised.score_outliers(features_df, features.WINDOW_FEATURES, model_dir)
