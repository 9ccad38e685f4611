"""Analyse the co-play graph to find players connected to flagged players."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from pitlens.functions.money import safe_divide
from pitlens.functions.time import to_micros
from pitlens.operators import graph
from pitlens.operators.coplay import (
    MAX_PLAIN_ROUND,
    find_frequent_pairs,
    pair_players_by_round,
    get_round_players,
    join_player_columns,
)
from pitlens.operators.ordered import with_running_aggregates
from pitlens.operators.relational import deduplicate_events, union_all
from pitlens.operators.skew import skew_join, skew_semi_join
from pitlens.operators.trailing import compute_trailing_stats
from pitlens.operators.windows import WINDOW, pane_index, sliding_correlation
from pitlens.rules import DETECTOR_RULES, TEAM_RULES
from pitlens.schemas import (
    PLAYER_PAIR_KEY,
    PLAYER_ROUND_KEY,
    ROUND_KEY,
    PLAYER_TABLE_KEY,
)
from pitlens.storage import materialize


def compute_hops_to_flagged(bets: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return each bettor's nearest flagged player in the co-play graph and the hop count."""
    round_players = materialize(get_round_players(bets))
    nearest_sources = graph.find_nearest_sources(
        find_frequent_pairs(round_players), flagged
    )
    bettors = round_players.select("player_id").distinct()
    return bettors.join(nearest_sources, "player_id", "left").withColumnRenamed(
        "source", "nearest_flagged"
    )


def compute_suspicion_rank(
    bets: DataFrame, flagged: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score players by personalised PageRank on the co-play graph, seeded with flagged players.

    This identifies flat-betting accomplices that no detector flags.
    """
    edges = find_frequent_pairs(materialize(get_round_players(bets)))
    ranks = graph.personalised_pagerank(
        edges, "shared_rounds", flagged, iterations, damping
    )
    return ranks.toDF("player_id", "is_flagged", "suspicion")


def detect_team_communities(
    bets: DataFrame, flagged: DataFrame, min_similarity: float = 0.75
) -> DataFrame:
    """Cluster connected flagged players into communities, returning one row per player.

    Solo counters overlap with teams only by chance, whereas teammates change tables together. Each
    edge is scored by cosine similarity: the number of gaming tables the two players share, divided
    by the geometric mean of their table counts. Label propagation runs on the edges that reach
    ``min_similarity``, weighted by shared rounds.

    ``community_id`` is derived from the lowest member ID. ``cohesion`` is the share of the player's
    co-play with flagged players that falls within their own community.
    """
    round_players = materialize(
        get_round_players(
            skew_semi_join(bets.select(PLAYER_ROUND_KEY), flagged, ["player_id"])
        )
    )
    edges = materialize(find_frequent_pairs(round_players))
    table_counts = round_players.groupBy("player_id").agg(
        count_distinct("table_id").alias("tables")
    )
    similarity = col("shared_tables") / sqrt(col("tables_1") * col("tables_2"))
    strong_edges = join_player_columns(edges, table_counts).where(
        similarity >= min_similarity
    )
    labels = graph.propagate_labels(strong_edges, "shared_rounds")

    is_intra_community = coalesce(col("community_1") == col("community_2"), lit(False))
    labelled_edges = join_player_columns(edges, labels, "left").withColumn(
        "is_inside", is_intra_community
    )
    intra_community_rounds = F.sum(
        when(col("is_inside"), col("shared_rounds")).otherwise(0)
    )
    members = materialize(
        graph.symmetrise_edges(labelled_edges, "shared_rounds", "is_inside")
        .groupBy("player_id")
        .agg(
            safe_divide(intra_community_rounds, F.sum("shared_rounds")).alias(
                "cohesion"
            )
        )
        .join(labels, "player_id", "left")
        .withColumn("community", coalesce("community", "player_id"))
    )
    communities = members.groupBy("community").agg(
        concat(lit("COMMUNITY_"), F.min("player_id")).alias("community_id"),
        count("*").alias("community_size"),
    )
    return skew_join(members, communities, "community").select(
        "player_id",
        "community_id",
        "community_size",
        (col("community_size") == 1).alias("is_solo"),
        "cohesion",
    )


def detect_spotter_call_ins(
    seat_events: DataFrame,
    bets: DataFrame,
    min_bets: int = 5,
    max_spread: float = 2.0,
    favourable_count: float = DETECTOR_RULES.favourable_count,
) -> DataFrame:
    """Pair players who enter on favourable counts with near-flat bettors already at the table.

    A spotter keeps the count at low stakes and calls a big player in. The candidate spotters for an
    entry are the other bettors in its round whose bets were nearly flat over the trailing window.

    A round normally has few entries, so every bettor is checked against every entry. If bad input
    puts many entries in one round, each bettor is joined only to the entries in panes where that
    bettor meets the flat-betting condition.
    """
    favourable_seats = seat_events.where(col("true_count") >= favourable_count)
    entrant_id = col("player_id").alias("entrant_id")
    pane = pane_index(col("event_us"))
    entries = deduplicate_events(
        favourable_seats, *ROUND_KEY, "event_us", entrant_id, pane.alias("pane")
    )
    round_players = skew_semi_join(
        bets.select(PLAYER_ROUND_KEY), favourable_seats, ROUND_KEY
    ).distinct()
    bet_amounts = bets.select("event_id", *PLAYER_TABLE_KEY, "event_us", "bet_amount")
    is_flat_betting = (
        (col("past_count") >= min_bets)
        & (col("past_min") > 0)
        & (col("past_max") <= col("past_min") * max_spread)
    )

    entries_per_round = F.sum("count").over(Window.partitionBy(*ROUND_KEY))
    entry_panes = materialize(
        entries.groupBy(*ROUND_KEY, "pane")
        .count()
        .withColumn("count", entries_per_round)
    )
    player_panes = skew_join(round_players, entry_panes, ROUND_KEY, "inner", like=bets)
    is_large_round = col("count") > MAX_PLAIN_ROUND
    if not entry_panes.where(is_large_round).isEmpty():
        large_round_panes = player_panes.where(is_large_round)
        flat_betting_panes = _find_matching_panes(
            is_flat_betting,
            materialize(
                skew_semi_join(bet_amounts, large_round_panes, PLAYER_TABLE_KEY)
            ),
        )
        candidate_panes = skew_semi_join(
            large_round_panes, flat_betting_panes, [*PLAYER_TABLE_KEY, "pane"]
        )
        player_panes = materialize(
            union_all(player_panes.where(~is_large_round), candidate_panes)
        )
    candidates = materialize(
        skew_join(player_panes, entries, [*ROUND_KEY, "pane"], "inner")
        .where(col("player_id") != col("entrant_id"))
        .drop("round_id", "pane", "count")
    )
    candidate_bets = skew_semi_join(bet_amounts, candidates, PLAYER_TABLE_KEY)
    trailing_stats = compute_trailing_stats(
        union_all(candidate_bets, candidates), PLAYER_TABLE_KEY, "bet_amount", WINDOW
    )
    call_ins = trailing_stats.where(col("entrant_id").isNotNull() & is_flat_betting)
    pairs = call_ins.groupBy("entrant_id", col("player_id").alias("spotter_id")).agg(
        count("*").alias("call_ins"), count_distinct("table_id").alias("tables_shared")
    )
    entry_counts = entries.groupBy("entrant_id").agg(
        count("*").alias("entrant_entries")
    )
    return skew_join(pairs, entry_counts, "entrant_id", like=candidates).withColumn(
        "call_in_share", col("call_ins") / col("entrant_entries")
    )


def _find_matching_panes(condition: Column, bet_amounts: DataFrame) -> DataFrame:
    """Per player and table, return each ``pane`` where the trailing stats ever meet ``condition``.

    The stats change only just after a bet is placed and just after it leaves the window.
    """
    after_bet_us = col("event_us") + 1
    change_us = explode(array(after_bet_us, after_bet_us + to_micros(WINDOW))).alias(
        "event_us"
    )
    with_change_points = union_all(
        bet_amounts, bet_amounts.select(*PLAYER_TABLE_KEY, change_us)
    )
    states = compute_trailing_stats(
        with_change_points, PLAYER_TABLE_KEY, "bet_amount", WINDOW
    ).where("event_id IS NULL")
    states = materialize(
        states.select(*PLAYER_TABLE_KEY, "event_us", condition.alias("holds"))
    )
    intervals = with_running_aggregates(
        states,
        PLAYER_TABLE_KEY,
        ["event_us"],
        previous={"last": struct("event_us", "holds")},
    )
    panes = sequence(pane_index(col("last.event_us")), pane_index(col("event_us") - 1))
    return intervals.where("last.holds").select(
        *PLAYER_TABLE_KEY, explode(panes).alias("pane")
    )


def get_opening_bets(bets: DataFrame) -> DataFrame:
    """Return each player's first bet in each round. Can be reapplied to merge partial results."""
    first_bet = F.min(struct("event_us", "event_id", "bet_amount")).alias("first")
    return (
        bets.groupBy(*PLAYER_ROUND_KEY)
        .agg(first_bet)
        .select(*PLAYER_ROUND_KEY, "first.*")
    )


def compute_pair_correlations(
    opening_bets: DataFrame, min_shared: int = TEAM_RULES.min_shared_rounds
) -> DataFrame:
    """Compute the correlation of bet amounts in shared rounds, per player pair and sliding window.

    ``opening_bets`` is the output of ``get_opening_bets``. A shared round takes the timestamp of
    the later bet.
    """
    paired_bets = pair_players_by_round(
        opening_bets.select(*ROUND_KEY, "player_id", "event_us", "bet_amount"),
        min_shared,
    )
    timestamped = paired_bets.withColumn(
        "event_us", greatest("event_us_1", "event_us_2")
    )
    return (
        sliding_correlation(
            timestamped, PLAYER_PAIR_KEY, "bet_amount_1", "bet_amount_2"
        )
        .where(col("size") >= min_shared)
        .select(
            *PLAYER_PAIR_KEY,
            "window_end",
            col("size").alias("shared_rounds"),
            col("correlation").alias("bet_corr"),
        )
    )
