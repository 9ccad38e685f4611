"""Detect suspected teams: flagged players who repeatedly bet in the same rounds.

Spotters place flat bets, so teammates' stakes need not correlate. Detection uses co-occurrence.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_prepend,
    array_size,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pitlens.functions.money import round_to_cents, coalesce_zero, divide_and_round
from pitlens.functions.time import TimeRange, to_micros, time_bucket_index
from pitlens.operators.coplay import pair_players_by_round, join_player_columns
from pitlens.operators.graph import connected_components
from pitlens.operators.relational import deduplicate_events, union_all
from pitlens.operators.skew import skew_join, skew_semi_join, apply_bloom_filter
from pitlens.rules import TEAM_RULES, TeamRules
from pitlens.schemas import PLAYER_PAIR_KEY, PLAYER_ROUND_KEY, ROUND_KEY
from pitlens.storage import materialize

TEAM_ID_PREFIX = "TEAM_"
TEAM_NAME_PREFIX = "AP_CLUSTER_"


def filter_suspect_alerts(
    alerts: DataFrame, rules: TeamRules = TEAM_RULES
) -> DataFrame:
    """Keep alerts that flag a player as a team suspect. A wide bet spread alone is not enough."""
    return alerts.where(col("anomaly_type").isin(*rules.flagging_types))


def flagged_players(
    alerts: DataFrame, as_of: datetime, rules: TeamRules = TEAM_RULES
) -> DataFrame:
    """Return the players with a flagging alert since the start of the lookback window."""
    is_recent = col("anomaly_detected_at") >= lit(as_of - rules.lookback)
    return (
        filter_suspect_alerts(alerts, rules)
        .where(is_recent)
        .select("player_id")
        .distinct()
    )


def build_links(
    round_pairs: DataFrame, rules: TeamRules = TEAM_RULES, per: Sequence[str] = ()
) -> DataFrame:
    """Count distinct round ids per pair as ``shared_rounds`` and drop pairs below the minimum."""
    links = round_pairs.groupBy(*per, *PLAYER_PAIR_KEY).agg(
        count_distinct("round_id").alias("shared_rounds")
    )
    return links.where(col("shared_rounds") >= rules.min_shared_rounds)


def build_flagged_links(
    alerts: DataFrame, bets: DataFrame, as_of: datetime, rules: TeamRules = TEAM_RULES
) -> DataFrame:
    """Build links between flagged players.

    A round counts if the lower-id player's bet is within the lookback window; the partner's bet
    may be of any age. Older bets are Bloom-filtered against the recent rounds during the scan, so
    shuffle size scales with the lookback window rather than the full history.
    """
    lookback = TimeRange(start=as_of - rules.lookback)
    # Predicate pushdown only works on the stored time column.
    if "event_time" in bets.columns:
        is_recent = lookback.contains(col("event_time"))
    else:
        is_recent = lookback.contains_micros(col("event_us"))
    flagged = flagged_players(alerts, as_of, rules)
    recent_bets = skew_semi_join(
        bets.where(is_recent).select(PLAYER_ROUND_KEY), flagged, ["player_id"]
    )
    # Bloom filter false positives have no recent bet to pair with, so they are never counted.
    older_bets = apply_bloom_filter(
        bets.where(~is_recent).select(PLAYER_ROUND_KEY), recent_bets, ROUND_KEY
    )
    older_bets = skew_semi_join(older_bets, flagged, ["player_id"])
    flagged_bets = union_all(recent_bets.withColumn("recent", lit(True)), older_bets)
    player_rounds = materialize(
        flagged_bets.groupBy(*PLAYER_ROUND_KEY).agg(F.max("recent").alias("recent"))
    )
    return build_links(
        pair_players_by_round(player_rounds, rules.min_shared_rounds).where("recent_1"),
        rules,
    )


def _team_id(player_col: str) -> Column:
    return concat(lit(TEAM_ID_PREFIX), player_col).alias("detected_team_id")


def _team_correlation(rules: TeamRules) -> Column:
    """Return an aggregate of the mean shared rounds per link, normalized to [0, 1]."""
    rounds_cap = count("*") * rules.full_correlation_rounds
    capped_rounds = least(F.sum("shared_rounds"), rounds_cap)
    return divide_and_round(capped_rounds, rounds_cap, 3, 2).alias("team_correlation")


def build_star_teams(
    links: DataFrame,
    *extra_aggs: Column,
    rules: TeamRules = TEAM_RULES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build a team for each player linked to higher ids, containing the player and those partners.

    Teams are not merged, so they may overlap. ``extra_aggs`` are computed over each team's links.
    """
    members = array_prepend(sort_array(collect_list("player_id_2")), col("player_id_1"))
    teams = links.groupBy(*per, "player_id_1").agg(
        _team_id("player_id_1"),
        (count("*") + 1).cast("int").alias("member_count"),
        _team_correlation(rules),
        concat(lit(TEAM_NAME_PREFIX), "player_id_1").alias("team_name"),
        members.alias("player_ids"),
        *extra_aggs,
    )
    return teams.drop("player_id_1")


def detect_teams(
    alerts: DataFrame,
    bets: DataFrame,
    players: DataFrame,
    as_of: datetime,
    rules: TeamRules = TEAM_RULES,
) -> DataFrame:
    """Detect suspected teams at ``as_of`` and score them against the roster's ground truth."""
    links = materialize(build_flagged_links(alerts, bets, as_of, rules))
    links = join_player_columns(
        links, players.select("player_id", "team_id", "team_name"), "left"
    )

    def collect_distinct(name: str) -> Column:
        values = array_union(collect_set(f"{name}_1"), collect_set(f"{name}_2"))
        return when(size(values) > 0, sort_array(values))

    true_positives = count("team_id_2") + least(count("team_id_1"), lit(1))
    return build_star_teams(
        links,
        divide_and_round(true_positives, count("*") + 1, 5, 4).alias(
            "team_detection_accuracy"
        ),
        collect_distinct("team_id").alias("actual_team_ids"),
        collect_distinct("team_name").alias("actual_team_names"),
        lit(as_of).alias("detected_at"),
        rules=rules,
    )


def detect_scheduled_teams(
    alerts: DataFrame,
    bets: DataFrame,
    run_range: TimeRange,
    rules: TeamRules = TEAM_RULES,
) -> DataFrame:
    """Detect teams for a series of scheduled runs, each limited to its own lookback window.

    Runs occur every ``rules.run_interval`` from the start of ``run_range`` to its end. All are
    computed in one pass: players are paired once per round, with an array of the run indices in
    which the round is visible and the player is flagged. Returns one row per team and run, with
    the run time as ``detected_at``.
    """
    first_run_us = to_micros(run_range.start)
    max_run_index = (run_range.end - run_range.start) // rules.run_interval
    scan_range = TimeRange(run_range.start - rules.lookback, run_range.end)

    def explode_by_run(df: DataFrame, timestamp_us: Column, *columns: str) -> DataFrame:
        first_run = greatest(
            -time_bucket_index(first_run_us - timestamp_us, rules.run_interval), lit(0)
        )
        expiry_offset_us = timestamp_us + to_micros(rules.lookback) - first_run_us
        last_run = least(
            time_bucket_index(expiry_offset_us, rules.run_interval), lit(max_run_index)
        )
        run = explode(when(first_run <= last_run, sequence(first_run, last_run)))
        return df.select(*columns, run.alias("run"))

    detected_at = col("anomaly_detected_at")
    event_us = col("event_us")
    suspect_alerts = filter_suspect_alerts(alerts, rules).where(
        scan_range.contains(detected_at)
    )
    flagged_by_run = explode_by_run(
        suspect_alerts, unix_micros(detected_at), "player_id"
    )
    bets_by_run = explode_by_run(
        bets.where(scan_range.contains_micros(event_us)), event_us, *PLAYER_ROUND_KEY
    )
    player_rounds = materialize(
        skew_semi_join(bets_by_run, flagged_by_run, ["player_id", "run"])
        .groupBy(*PLAYER_ROUND_KEY)
        .agg(sort_array(collect_set("run")).alias("runs"))
    )
    round_pairs = pair_players_by_round(player_rounds, rules.min_shared_rounds)
    round_pairs = round_pairs.withColumn(
        "run", explode(array_intersect("runs_1", "runs_2"))
    )
    teams = build_star_teams(
        build_links(round_pairs, rules, per=["run"]), rules=rules, per=["run"]
    )
    run_time = timestamp_micros(
        col("run") * to_micros(rules.run_interval) + first_run_us
    )
    return teams.withColumn("detected_at", run_time).drop("run")


def team_history(team_runs: DataFrame) -> DataFrame:
    """Return each team's latest ``detect_scheduled_teams`` result, first-seen time and run count."""
    detail_cols = ["member_count", "team_correlation", "player_ids"]
    return team_runs.groupBy("detected_team_id").agg(
        *(max_by(name, "detected_at").alias(name) for name in detail_cols),
        F.max("detected_at").alias("detected_at"),
        F.min("detected_at").alias("first_detected_at"),
        count("*").alias("runs_detected"),
    )


def build_connected_teams(links: DataFrame, rules: TeamRules = TEAM_RULES) -> DataFrame:
    """Build one team per connected component of linked players, so teams never overlap."""
    links = materialize(links)
    components = connected_components(links)
    members = components.groupBy("component").agg(
        count("*").cast("int").alias("member_count"),
        sort_array(collect_list("player_id")).alias("player_ids"),
    )
    link_stats = (
        skew_join(
            links,
            components.withColumnRenamed("player_id", "player_id_1"),
            "player_id_1",
        )
        .groupBy("component")
        .agg(count("*").alias("links"), _team_correlation(rules))
    )
    return members.join(link_stats, "component").select(
        _team_id("component"), "member_count", "links", "team_correlation", "player_ids"
    )


def explode_team_members(teams: DataFrame) -> DataFrame:
    """Return one row per stored team and distinct non-null member."""
    members = teams.select("detected_team_id", explode("player_ids").alias("player_id"))
    return members.where(col("player_id").isNotNull()).distinct()


def compute_team_profit(
    teams: DataFrame, bets: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute the total amounts staked and won by the members of each stored team.

    Events are pre-aggregated by player and gaming table before the join to teams.
    """
    stakes = deduplicate_events(
        bets, "player_id", "table_id", round_to_cents("bet_amount").alias("staked")
    )
    payouts = deduplicate_events(
        outcomes, "player_id", round_to_cents("payout").alias("won")
    )
    activity = (
        union_all(stakes, payouts)
        .groupBy("player_id", "table_id")
        .agg(F.sum("staked").alias("staked"), F.sum("won").alias("won"))
    )
    has_bet = col("table_id").isNotNull()
    winner_sort_key = when(col("won").isNotNull(), struct(-col("won"), "player_id"))
    totals = (
        skew_join(
            activity,
            materialize(explode_team_members(teams)),
            "player_id",
            "inner",
            like=bets,
        )
        .groupBy("detected_team_id")
        .agg(
            count_distinct(when(has_bet, col("player_id"))).alias("active_members"),
            count_distinct("table_id").alias("tables_played"),
            F.sum("staked").alias("staked"),
            F.sum("won").alias("won"),
            min_by("player_id", winner_sort_key).alias("top_winner"),
        )
    )
    member_count = array_size(array_distinct(array_compact("player_ids")))
    return teams.join(totals, "detected_team_id", "left").select(
        "detected_team_id",
        coalesce_zero(member_count, "bigint").alias("members"),
        coalesce_zero("active_members", "bigint").alias("active_members"),
        coalesce_zero("tables_played", "bigint").alias("tables_played"),
        coalesce_zero("staked").alias("total_staked"),
        coalesce_zero("won").alias("total_won"),
        "top_winner",
    )
