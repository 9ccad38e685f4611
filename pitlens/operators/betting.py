"""Bet-sizing metrics and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    regr_slope,
    rint,
    sequence,
    signum,
    size,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from pitlens.functions.money import round_to_cents, safe_divide, total
from pitlens.functions.stats import correlation, exceeds_threshold, has_multiple_values
from pitlens.operators.accounts import aggregate_round_winnings
from pitlens.operators.detectors import filter_bets_with_count
from pitlens.operators.ordered import with_running_aggregates
from pitlens.operators.relational import deduplicate_events, alias_columns
from pitlens.operators.roster import with_roles, with_table_settings
from pitlens.operators.skew import skew_join
from pitlens.operators.trailing import compute_trailing_stats
from pitlens.operators.windows import PANES_PER_WINDOW, WINDOW, pane_end, pane_index
from pitlens.schemas import PLAYER_ROUND_KEY, PLAYER_TABLE_KEY
from pitlens.storage import materialize

# Minimum sample size needed to profile a player's betting style reliably.
MIN_PROFILE_BETS = 20
STYLE_COLUMNS = ("count_corr", "bet_variation", "mean_count")


def find_bet_outliers(
    bets: DataFrame, min_history: int = 20, threshold: float = 3.0
) -> DataFrame:
    """Find bets whose trailing-window z-score, per player and table, exceeds ``threshold``."""
    stakes = filter_bets_with_count(bets).select(
        "event_id", *PLAYER_TABLE_KEY, "event_us", "bet_amount"
    )
    z_score = try_divide(col("bet_amount") - col("past_mean"), col("past_stddev"))
    has_history = (col("past_count") >= min_history) & (
        col("past_min") < col("past_max")
    )
    return (
        compute_trailing_stats(stakes, PLAYER_TABLE_KEY, "bet_amount", WINDOW)
        .where(has_history)
        .select(
            "event_id",
            *PLAYER_TABLE_KEY,
            "bet_amount",
            col("past_count").alias("history_bets"),
            col("past_mean").alias("history_mean"),
            col("past_stddev").alias("history_stddev"),
            z_score.alias("z_score"),
        )
        .where(exceeds_threshold(col("z_score"), threshold))
    )


def compute_bet_change_rate(bets: DataFrame, min_hands: int = 5) -> DataFrame:
    """Compute the stake change rate per player, table and window.

    Also counts the changes in the same direction as the true count. Each bet is compared with the
    previous one once, and the result is counted in every window that contains both bets. This
    avoids re-sorting the bets for each window.
    """
    stakes = filter_bets_with_count(bets).select(
        "event_id", *PLAYER_TABLE_KEY, "event_us", "bet_amount", "true_count"
    )
    bet = struct("event_us", "bet_amount", "true_count")
    bets_with_previous = with_running_aggregates(
        stakes, PLAYER_TABLE_KEY, ["event_us", "event_id"], previous={"before": bet}
    )
    stake_direction, count_direction = (
        signum(col(name) - col("before")[name]) for name in ("bet_amount", "true_count")
    )
    panes = bets_with_previous.groupBy(
        *PLAYER_TABLE_KEY,
        pane_index(col("event_us")).alias("pane"),
        pane_index(col("before.event_us")).alias("pane_before"),
    ).agg(
        count("*").alias("hand_count"),
        count_if(stake_direction != 0).alias("changes"),
        count_if(stake_direction * count_direction > 0).alias("changes_with_count"),
    )
    last_pane = explode(sequence("pane", col("pane") + (PANES_PER_WINDOW - 1)))
    is_previous_in_window = col("pane_before") > col("last_pane") - PANES_PER_WINDOW
    change_aggs = {
        name: F.sum(when(is_previous_in_window, col(name)).otherwise(0))
        for name in ("changes", "changes_with_count")
    }
    return (
        panes.withColumn("last_pane", last_pane)
        .groupBy(*PLAYER_TABLE_KEY, pane_end(col("last_pane")).alias("window_end"))
        .agg(F.sum("hand_count").alias("hand_count"), *alias_columns(change_aggs))
        .where(col("hand_count") >= min_hands)
        .withColumn(
            "bet_change_rate", safe_divide(col("changes"), col("hand_count") - 1)
        )
    )


def compute_ramp_adherence(
    bets: DataFrame,
    profiles: DataFrame,
    gaming_tables: DataFrame,
    tolerance: float = 0.001,
) -> DataFrame:
    """Count bets at, above and below the expected stake for each player with a bet ramp."""
    funds = (col("bankroll_after") + col("bet_amount")).alias("funds")
    stakes = deduplicate_events(
        bets, *PLAYER_TABLE_KEY, "bet_amount", rint("true_count").alias("count"), funds
    )
    ramps = profiles.select("player_id", "ramp_counts", "ramp_units")
    bets_with_ramps = skew_join(
        with_table_settings(stakes, gaming_tables, "table_min", "table_max", like=bets),
        materialize(ramps).where(size("ramp_counts") > 0),
        "player_id",
        "inner",
        like=bets,
    )

    ramp_counts = col("ramp_counts")
    stake = col("bet_amount")
    table_min = col("table_min").cast("double")
    table_max = col("table_max").cast("double")
    clamped_count = greatest(
        get(ramp_counts, 0), least(try_element_at(ramp_counts, lit(-1)), "count")
    )
    units = get(
        "ramp_units", array_position(ramp_counts, clamped_count.cast("int")) - 1
    )
    excess = stake - least(table_min * coalesce(units, lit(1.0)), table_max, "funds")
    return (
        bets_with_ramps.withColumn("excess", excess)
        .groupBy("player_id")
        .agg(
            count("*").alias("bets"),
            count_if(F.abs("excess") <= tolerance).alias("on_ramp"),
            count_if(col("excess") > tolerance).alias("above_ramp"),
            count_if(col("excess") < -tolerance).alias("below_ramp"),
            count_if((stake < table_min) | (stake > table_max)).alias("outside_limits"),
        )
    )


def fit_bet_ramps(
    bets: DataFrame, gaming_tables: DataFrame, min_bets: int = MIN_PROFILE_BETS
) -> DataFrame:
    """Fit a least-squares regression of stake, in table minimums, on true count for each player."""
    stakes = deduplicate_events(
        filter_bets_with_count(bets), *PLAYER_TABLE_KEY, "bet_amount", "true_count"
    )
    tables_with_minimum = gaming_tables.where(col("table_min") > 0)
    bets_with_minimum = with_table_settings(
        stakes, tables_with_minimum, "table_min", like=bets
    )
    y_col, x_col = "units", "true_count"
    slope = when(
        has_multiple_values(x_col),
        when(has_multiple_values(y_col), regr_slope(y_col, x_col)).otherwise(0.0),
    )
    return (
        bets_with_minimum.withColumn(
            "units", col("bet_amount") / col("table_min").cast("double")
        )
        .groupBy("player_id")
        .agg(
            count("*").alias("bets"),
            slope.alias("slope"),
            (avg(y_col) - slope * avg(x_col)).alias("intercept"),
            (correlation(y_col, x_col) ** 2).alias("r_squared"),
        )
        .where(col("bets") >= min_bets)
    )


def compute_betting_styles(
    bets: DataFrame, min_bets: int = MIN_PROFILE_BETS
) -> DataFrame:
    """Compute the ``STYLE_COLUMNS`` features for each regular bettor.

    These are the correlation between stake and true count, the stake's coefficient of variation,
    and the mean true count across the player's bets.
    """
    stakes = deduplicate_events(
        filter_bets_with_count(bets), "player_id", "bet_amount", "true_count"
    )
    return (
        stakes.groupBy("player_id")
        .agg(
            ((count("*") >= min_bets) & (avg("bet_amount") > 0)).alias("is_regular"),
            coalesce(correlation("bet_amount", "true_count"), lit(0.0)).alias(
                "count_corr"
            ),
            try_divide(stddev_pop("bet_amount"), avg("bet_amount")).alias(
                "bet_variation"
            ),
            avg("true_count").alias("mean_count"),
        )
        .where("is_regular")
        .drop("is_regular")
    )


def compute_edge_by_true_count(
    bets: DataFrame, outcomes: DataFrame, players: DataFrame
) -> DataFrame:
    """Aggregate stakes and returns by ground-truth player role and rounded true count.

    A *play* is a player's first bet in a round, joined to their total winnings for that round.
    """
    first_bet = F.min(struct("event_us", "event_id", "bet_amount", "true_count")).alias(
        "first"
    )
    count_bucket = rint("first.true_count").try_cast("bigint").alias("count_bucket")
    player_totals = (
        bets.groupBy(*PLAYER_ROUND_KEY)
        .agg(first_bet)
        .join(aggregate_round_winnings(outcomes), PLAYER_ROUND_KEY, "left")
        .groupBy("player_id", count_bucket)
        .agg(
            count("*").alias("plays"),
            count_if(col("outcomes").isNull()).alias("unsettled"),
            F.sum(round_to_cents("first.bet_amount")).alias("staked"),
            F.sum("won").alias("won"),
        )
    )
    return (
        with_roles(player_totals, players)
        .groupBy("player_role", "count_bucket")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("unsettled").alias("unsettled"),
            total("staked").alias("total_staked"),
            total("won").alias("total_won"),
        )
        .withColumn(
            "return_pct", safe_divide(col("total_won") * 100, col("total_staked"))
        )
    )


def compute_stake_quantiles(bets: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p50, p90 and p99 stake per gaming table using a mergeable sketch.

    Each quantile is an observed amount, with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("bet_amount", list(probabilities.values()), accuracy)
    return (
        filter_bets_with_count(bets)
        .groupBy("table_id")
        .agg(
            count("*").alias("bets"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )
