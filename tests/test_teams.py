import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from pitlens.functions.time import TimeRange
from pitlens.operators import coplay, graph, network
from pitlens.operators import teams as team_operators
from pitlens.plans import teams, teams_sql
from pitlens.plans.defaults import AS_OF, NIGHT
from pitlens.schemas import PLAYER_PAIR_KEY
from pitlens.storage import materialize
from tests.support.compare import (
    assert_same_rows,
    query_duckdb,
    collect_records,
    values,
)
from tests.support.rows import (
    alert,
    make_bet,
    make_outcome,
    player,
    make_shared_round_bets,
    make_seat,
)

SEAT_SCHEMA = "table_id string, round_id string, player_id string"
LINK_SCHEMA = "player_id_1 string, player_id_2 string"


def test_teams_are_star_graphs_of_flagged_players_with_ten_shared_rounds(
    spark, catalog_of
):
    data_dir = catalog_of(
        bet_events=make_shared_round_bets("ABCS", 10)
        + make_shared_round_bets("XY", 9, table_id="T2"),
        stored_anomalies=[*map(alert, "ABCXY"), alert("S", kind="HIGH_BET_SPREAD")],
        players=[player("A", team_id="CREW"), player("B")],
    ).folder
    teams_df = teams.team_detection_upsert(spark, data_dir)
    columns = ["team_name", "player_ids", "team_detection_accuracy", "actual_team_ids"]
    assert values(teams_df, *columns) == [
        ("AP_CLUSTER_A", ["A", "B", "C"], Decimal("0.3333"), ["CREW"]),
        ("AP_CLUSTER_B", ["B", "C"], 0, None),
    ]


def test_schedule_catches_up_without_duplicating_runs(spark, small_night, output):
    first_half = TimeRange(NIGHT.start, NIGHT.start + timedelta(hours=3, minutes=10))
    for time_range in (first_half, NIGHT, NIGHT):
        history_df = teams.team_detection_schedule(
            spark, small_night, output=output, during=time_range
        )
    assert_same_rows(
        collect_records(history_df), query_duckdb(small_night, teams_sql.TEAM_HISTORY)
    )


def test_pairs_from_large_rounds_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(coplay, "MAX_PLAIN_ROUND", 5)
    monkeypatch.setattr(coplay, "_PLAYERS_PER_BLOCK", 4)
    rng = random.Random(2)
    player_ids = [f"P{i:02d}" for i in range(30)]
    rounds = [
        sorted(rng.sample(player_ids, rng.choice([3, 5, 6, 9, 9, 20])))
        for _ in range(25)
    ]
    pair_counts = Counter(
        pair for players in rounds for pair in combinations(players, 2)
    )
    seats = [
        ("T", str(i), player_id)
        for i, players in enumerate(rounds)
        for player_id in players
    ]
    pairs_df = coplay.find_frequent_pairs(
        spark.createDataFrame(seats, SEAT_SCHEMA), min_shared=4
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 4
    )
    assert values(pairs_df, *PLAYER_PAIR_KEY, "shared_rounds") == expected


def test_oversized_round_does_not_generate_all_pairs(spark):
    large_round_df = spark.range(50_000).selectExpr(
        "'T'", "'jammed'", "concat('P', id)"
    )
    regular_seats = [
        ("T", str(i), player_id) for i in range(9) for player_id in ("P1", "P2")
    ]
    pairs_df = coplay.pair_players_by_round(
        spark.createDataFrame(regular_seats, SEAT_SCHEMA).union(large_round_df),
        min_shared=10,
    )
    assert values(pairs_df, *PLAYER_PAIR_KEY) == [("P1", "P2")] * 10


def test_connected_components_of_long_shuffled_chains(spark):
    player_ids = [f"P{i:03d}" for i in range(260)]
    random.Random(4).shuffle(player_ids)
    chains = [player_ids[:200], player_ids[200:258], player_ids[258:]]
    links = [sorted(link) for chain in chains for link in zip(chain, chain[1:])]
    components_df = graph.connected_components(
        spark.createDataFrame(links, LINK_SCHEMA)
    )
    expected = sorted(
        (player_id, min(chain)) for chain in chains for player_id in chain
    )
    assert values(components_df, "player_id", "component") == expected


def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark):
    chain = "ZbcdefghijklA"
    links_df = spark.createDataFrame(
        [sorted(link) for link in zip(chain, chain[1:])] + [["x", "y"]], LINK_SCHEMA
    )
    sources_df = spark.createDataFrame([("Z",), ("A",)], "player_id string")
    expected = [
        (player_id, min(i, 12 - i), "Z" if i < 6 else "A")
        for i, player_id in enumerate(chain)
    ]
    nearest_df = graph.find_nearest_sources(links_df, sources_df)
    assert values(nearest_df, "player_id", "hops", "source") == sorted(expected)


def test_weak_bridge_does_not_merge_communities(spark):
    strong_links = [
        (*pair, 50) for team in ("ABC", "XYZ") for pair in combinations(team, 2)
    ]
    links_df = spark.createDataFrame(
        [*strong_links, ("C", "X", 10), ("0", "Z", 10)], f"{LINK_SCHEMA}, rounds long"
    )
    communities = defaultdict(str)
    for player_id, label in values(
        graph.propagate_labels(links_df, "rounds"), "player_id", "community"
    ):
        communities[label] += player_id
    assert sorted(communities.values()) == ["0XYZ", "ABC"]


def test_label_propagation_converges_on_long_chain_and_bipartite_graph(spark):
    chain = [f"P{i:02d}" for i in range(40)]
    links = [
        *zip(chain, chain[1:]),
        *((left, right) for left in "abcd" for right in "wxyz"),
    ]
    links_df = spark.createDataFrame(
        [(*link, 10) for link in links], f"{LINK_SCHEMA}, rounds long"
    )
    labels = dict(
        values(graph.propagate_labels(links_df, "rounds"), "player_id", "community")
    )
    for player_id, label in labels.items():
        votes = Counter(
            labels[b if a == player_id else a] for a, b in links if player_id in (a, b)
        )
        assert votes[label] + 1 >= max(votes.values())
    assert len(labels) == 48 and len(set(labels.values())) < 30


def test_communities_meet_pairwise_precision_and_recall_thresholds(spark, large_night):
    community_ids = dict(
        values(teams.team_communities(spark, large_night), "player_id", "community_id")
    )
    roster = query_duckdb(
        large_night, "SELECT player_id, team_id FROM players WHERE team_id IS NOT NULL"
    )
    team_ids = {row["player_id"]: row["team_id"] for row in roster}
    pairs = list(combinations(community_ids, 2))
    predicted_pairs = {(a, b) for a, b in pairs if community_ids[a] == community_ids[b]}
    true_pairs = {(a, b) for a, b in pairs if team_ids.get(a, a) == team_ids.get(b, b)}
    assert len(predicted_pairs & true_pairs) >= 0.7 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.7 * len(true_pairs)


def test_card_counter_sharing_one_table_with_team_stays_solo(
    spark, catalog_of, empty_night
):
    players_by_table = {"T1": "ABS", "T2": "AB", "T3": "AB", "T4": "S", "T5": "SU"}
    bets = [
        bet
        for table_id, players in players_by_table.items()
        for bet in make_shared_round_bets(players, 10, table_id=table_id)
    ]
    data_dir = catalog_of(
        bet_events=bets * 2, stored_anomalies=[*map(alert, "ABS")]
    ).folder
    assert values(
        teams.team_communities(spark, data_dir), "community_id", "is_solo", "cohesion"
    ) == [
        ("COMMUNITY_A", False, 0.75),
        ("COMMUNITY_A", False, 0.75),
        ("COMMUNITY_S", True, 0.0),
    ]
    assert teams.team_communities(spark, empty_night).isEmpty()


def test_network_metrics_for_coplay_chain(spark, catalog_of):
    bets = (
        make_shared_round_bets("AB", 10)
        + make_shared_round_bets("BC", 15, 10)
        + make_shared_round_bets("CD", 9, 30)
    )
    bets += make_shared_round_bets("XY", 5, 50) + make_shared_round_bets(
        "XY", 5, 50, table_id="T2"
    )
    bets += make_shared_round_bets("XZ", 9, 60)
    data_dir = catalog_of(
        bet_events=bets * 2, stored_anomalies=[*map(alert, "ABCY")]
    ).folder

    expected_pairs = [
        ("A", "B", 10, 1, 10, 25),
        ("B", "C", 15, 1, 25, 24),
        ("X", "Y", 10, 2, 19, 10),
    ]
    assert values(teams.coplay_pairs(spark, data_dir), "*") == expected_pairs
    assert values(teams.team_components(spark, data_dir), "*") == [
        ("TEAM_A", 3, 2, 0.25, [*"ABC"])
    ]
    unflagged_df = teams.hops_to_flagged(spark, data_dir).where("NOT hops <=> 0")
    assert values(unflagged_df, "*") == [
        ("D", None, None),
        ("X", 1, "Y"),
        ("Z", None, None),
    ]
    ranks = dict(
        values(teams.suspicion_rank(spark, data_dir), "player_id", "suspicion")
    )
    assert ranks["X"] == pytest.approx(0.85 / 1.85 * (1 - 0.85**20))
    assert sum(ranks.values()) == pytest.approx(4)


def test_top_winner_of_losing_team_is_player_with_smallest_loss(spark, catalog_of):
    data_dir = catalog_of(
        stored_teams=[{"detected_team_id": "t", "player_ids": [*"ABBC", None]}],
        bet_events=[
            make_bet("A", 0, 1.005),
            make_bet("A", 1, 2.0, table_id="T2"),
            make_bet("X", 0),
        ],
        outcome_events=[make_outcome("A", 0, -7.0), make_outcome("B", 0, -3.0)] * 2,
    ).folder
    expected = [("t", 3, 1, 2, Decimal("3.01"), -10, "B")]
    assert values(teams.suspected_team_profit(spark, data_dir), "*") == expected


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of every scratch table written by the team and network operators."""
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (network, team_operators):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    return row_counts


def test_old_bets_are_not_materialized_unless_round_is_recent(catalog_of, stored_rows):
    old_bets = [
        bet
        for day in range(1, 31)
        for bet in make_shared_round_bets("ABC", 100, -86_400 * day)
    ]
    long_round_bets = [
        make_bet("B", -500_000, round_id="x"),
        *(make_bet(player_id, 0, round_id="x") for player_id in "AC"),
    ]
    catalog = catalog_of(
        bet_events=old_bets + long_round_bets + make_shared_round_bets("ABC", 9),
        stored_anomalies=[*map(alert, "ABC")],
    )
    links_df = team_operators.build_flagged_links(
        catalog.anomalies, catalog.bets, AS_OF
    )
    assert values(links_df, "*") == [("A", "B", 10), ("A", "C", 10)]
    assert max(stored_rows) == 30


@pytest.mark.parametrize("crowd", [0, 700])
def test_spotter_requires_five_near_flat_bets_in_preceding_half_hour(
    spark, catalog_of, stored_rows, crowd
):
    def make_bet_history(
        player_id: str, first_offset: float, first_amount: float
    ) -> list[dict]:
        return [
            make_bet(player_id, first_offset, first_amount),
            *make_shared_round_bets([player_id], 5, first=1796),
        ]

    bets = make_bet_history("spotter", 0, 50.0) + make_bet_history(
        "too early", -1e-6, 50.0
    )
    bets += make_bet_history("wild", 0, 50.5)
    bets += [make_bet(f"bettor {n}", 1799, round_id="r1800") for n in range(crowd)]
    entrants = ["big player", *(f"entrant {n}" for n in range(crowd))]
    seats = [make_seat(player_id, 1800, 1.0) for player_id in entrants] + [
        make_seat("big player", 9000, 1.0)
    ]
    call_ins_df = teams.spotter_call_ins(
        spark, catalog_of(bet_events=bets, seat_events=seats).folder
    )
    rows = values(call_ins_df, "*")
    assert rows[0] == ("big player", "spotter", 1, 1, 2, 0.5) and len(rows) == len(
        entrants
    )
    assert max(stored_rows) <= 3 * (crowd + 20)
