"""Find pairs of players who frequently bet in the same rounds.

A blackjack round has at most seven seats, so a self-join on the round key scales linearly. However,
malformed input can assign any number of players to one round id, making the join quadratic. These
oversized rounds use prefix filtering, which finds the same frequent pairs without enumerating all
pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from pitlens.operators.relational import union_all
from pitlens.operators.skew import skew_join
from pitlens.rules import TEAM_RULES
from pitlens.schemas import PLAYER_PAIR_KEY, PLAYER_ROUND_KEY, ROUND_KEY
from pitlens.storage import materialize

# Rounds with more players than this are treated as oversized.
MAX_PLAIN_ROUND = 32
_PLAYERS_PER_BLOCK = 256


def get_round_players(bets: DataFrame) -> DataFrame:
    """Return the distinct player and round combinations in ``bets``."""
    return bets.select(PLAYER_ROUND_KEY).distinct()


def pair_players_by_round(round_players: DataFrame, min_shared: int) -> DataFrame:
    """Return one row per round and pair of players in that round.

    Pairs sharing fewer than ``min_shared`` rounds may be missing rows, so callers must apply that
    threshold or a stricter one. ``round_players`` must have one row per round and player and is
    read more than once. Its columns outside the round key are returned twice, suffixed ``_1`` for
    the smaller player id and ``_2`` for the larger.
    """
    round_sizes = round_players.groupBy(*ROUND_KEY).agg(count("*").alias("crowd"))
    oversized_rounds = round_sizes.where(col("crowd") > MAX_PLAIN_ROUND)
    if oversized_rounds.isEmpty():
        return _join_pairs(round_players, round_players, ROUND_KEY)
    return _pair_with_prefix_filter(
        round_players, materialize(oversized_rounds), min_shared
    )


def _suffix_columns(df: DataFrame, suffix: int, exclude_cols: list[str]) -> DataFrame:
    cols_to_rename = [name for name in df.columns if name not in exclude_cols]
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in cols_to_rename})


def _join_pairs(first: DataFrame, second: DataFrame, on: list[str]) -> DataFrame:
    pairs = _suffix_columns(first, 1, on).join(_suffix_columns(second, 2, on), on)
    return pairs.where(col("player_id_1") < col("player_id_2"))


def _pair_with_prefix_filter(
    round_players: DataFrame, oversized_rounds: DataFrame, min_shared: int
) -> DataFrame:
    """Pair players using prefix filtering (Chaudhuri, Ganti and Kaushik).

    Each player's ``min_shared - 1`` largest oversized rounds (the suffix) are excluded from
    candidate generation. Two players who share ``min_shared`` rounds still match on the smallest of
    them, so joining the remaining rounds (the prefix) finds every frequent pair. Suffix rounds are
    then looked up only for those candidate pairs.
    """
    players_with_round_size = materialize(
        skew_join(round_players, oversized_rounds, ROUND_KEY)
    )
    regular_rows = players_with_round_size.where(col("crowd").isNull()).drop("crowd")
    skewed_rows = players_with_round_size.where(col("crowd").isNotNull())

    rank_window = Window.partitionBy("player_id").orderBy(desc("crowd"), *ROUND_KEY)
    ranked_rows = skewed_rows.withColumn("rank", row_number().over(rank_window))
    suffix_rows = materialize(
        ranked_rows.where(col("rank") < min_shared).select(PLAYER_ROUND_KEY)
    )
    prefix_rows = skewed_rows.join(suffix_rows, PLAYER_ROUND_KEY, "left_anti")
    prefix_pairs = materialize(
        union_all(
            _join_pairs(regular_rows, regular_rows, ROUND_KEY),
            _join_pairs_salted(prefix_rows),
        )
    )

    candidates = prefix_pairs.select(PLAYER_PAIR_KEY).distinct()
    suffix_pairs = union_all(
        *(
            skew_join(
                candidates,
                _suffix_columns(suffix_rows, i, ROUND_KEY),
                f"player_id_{i}",
                "inner",
            )
            for i in (1, 2)
        )
    ).distinct()
    for i in (1, 2):
        suffix_pairs = suffix_pairs.join(
            _suffix_columns(skewed_rows.drop("crowd"), i, ROUND_KEY),
            [*ROUND_KEY, f"player_id_{i}"],
        )
    return union_all(prefix_pairs, suffix_pairs)


def _join_pairs_salted(skewed_rows: DataFrame) -> DataFrame:
    """Pair players in oversized rounds, salting the join key to reduce skew."""
    num_buckets = ceil(col("crowd") / _PLAYERS_PER_BLOCK)
    salted = skewed_rows.withColumn("block", pmod(xxhash64("player_id"), num_buckets))
    replicated = skewed_rows.withColumn(
        "block", explode(sequence(lit(0), num_buckets - 1))
    )
    return _join_pairs(
        salted.drop("crowd"), replicated.drop("crowd"), [*ROUND_KEY, "block"]
    ).drop("block")


def find_frequent_pairs(
    round_players: DataFrame, min_shared: int = TEAM_RULES.min_shared_rounds
) -> DataFrame:
    """Count shared rounds and tables for pairs who share at least ``min_shared`` rounds."""
    pair_table_counts = (
        pair_players_by_round(round_players, min_shared)
        .groupBy(*PLAYER_PAIR_KEY, "table_id")
        .count()
    )
    return (
        pair_table_counts.groupBy(*PLAYER_PAIR_KEY)
        .agg(F.sum("count").alias("shared_rounds"), count("*").alias("shared_tables"))
        .where(col("shared_rounds") >= min_shared)
    )


def join_player_columns(
    pairs: DataFrame, players: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``players`` to each side of a pair, suffixing its columns with ``_1`` and ``_2``."""
    joined = pairs
    for i in (1, 2):
        joined = skew_join(
            joined, _suffix_columns(players, i, []), f"player_id_{i}", how, like=pairs
        )
    return joined


def find_coplay_pairs(
    bets: DataFrame, min_shared: int = TEAM_RULES.min_shared_rounds
) -> DataFrame:
    """Return frequent pairs with the total number of rounds each player played."""
    round_players = materialize(get_round_players(bets))
    round_counts = round_players.groupBy("player_id").agg(count("*").alias("rounds"))
    return join_player_columns(
        materialize(find_frequent_pairs(round_players, min_shared)), round_counts
    ).select(*PLAYER_PAIR_KEY, "shared_rounds", "shared_tables", "rounds_1", "rounds_2")
