"""Tests comparing sketch estimates and nearest neighbour search with exact results."""

import numpy as np
import pytest

from pitlens.operators import neighbours
from pitlens.plans import players
from tests.support.compare import collect_records
from tests.support.jobs import run


@pytest.fixture(params=["large_night", "awkward_night", "empty_night"])
def night(request):
    return request.getfixturevalue(request.param)


def index_by(key: str, rows: list[dict]) -> dict:
    return {row[key]: row for row in rows}


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key] == pytest.approx(row, rel=0.03, abs=1)


def assert_nearest_neighbours(
    actual: list[dict], points: dict[str, list[float]]
) -> None:
    k = min(3, len(points) - 1)
    all_points = np.array(list(points.values()))
    actual.sort(
        key=lambda row: (row["player_id"], row["distance"], row["neighbour_rank"])
    )
    expected_ranks = [
        (name, rank) for name in sorted(points) for rank in range(1, k + 1)
    ]
    assert [
        (row["player_id"], row["neighbour_rank"]) for row in actual
    ] == expected_ranks
    assert len({(row["player_id"], row["neighbour_id"]) for row in actual}) == len(
        actual
    )
    for row in actual:
        query_point = np.array(points[row["player_id"]])
        assert row["neighbour_id"] != row["player_id"]
        distance = np.linalg.norm(query_point - points[row["neighbour_id"]])
        assert row["distance"] == pytest.approx(distance, rel=1e-15, abs=1e-9)
        assert (
            distance
            <= np.partition(np.linalg.norm(all_points - query_point, axis=1), k)[k]
            + 1e-9
        )


@pytest.mark.parametrize("size", [1, 3, 4500])
def test_nearest_neighbours_with_random_collinear_and_duplicate_points(spark, size):
    coordinates = np.random.default_rng(6).normal(size=(size, 3))
    coordinates[1::3, :2] = coordinates[2::3] = 0
    coordinates[0] = 1e9
    points = {f"P{i}": point for i, point in enumerate(coordinates.tolist())}
    points_df = spark.createDataFrame(
        [(name, *p) for name, p in points.items()], ["player_id", *"xyz"]
    )
    actual = collect_records(
        neighbours.find_nearest_neighbours(points_df, "player_id", "xyz", 3)
    )
    assert_nearest_neighbours(actual, points)
