"""Exact k-nearest-neighbour search in three dimensions, without a cross join.

Points that are close in space are usually close on a Z-order curve, and a shifted curve catches
the pairs that the first one separates (Yao, Li and Kumar). Sorting along a few curves therefore
gives each point good initial candidates. Any closer neighbour lies within the distance of the
farthest candidate, and is found by a join on grid cells of about that size. This keeps the number
of query points per cell small, even in dense clusters.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    conv,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    rint,
    row_number,
    sqrt,
)

from pitlens.operators.relational import union_all
from pitlens.operators.skew import skew_join
from pitlens.session import shuffle_partitions
from pitlens.storage import materialize

# Distances that differ by less than this count as tied.
TIE_TOLERANCE = 1e-10

# Irrational shifts keep the curves' discontinuities from lining up at any scale.
_CURVE_SHIFTS = ((0, 0, 0), (math.sqrt(2) % 1, math.sqrt(3) % 1, math.sqrt(5) % 1))
_CANDIDATES_PER_NEIGHBOUR = 8
_BITS_PER_AXIS = 21
_MIN_POINTS_PER_TASK = 200
_MAX_POINTS_PER_TASK = 100_000


def find_nearest_neighbours(
    points: DataFrame, id_column: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours: ``neighbour_rank``, ``neighbour_id``, ``distance``."""
    points = materialize(points.select(id_column, *axes).toDF("id", *"xyz"))
    candidates = materialize(_closest(_find_z_order_candidates(points, k), k))
    nearest = _closest(
        union_all(candidates, _find_closer_neighbours(candidates, points)), k
    )
    return nearest.withColumnRenamed("id", id_column)


def _closest(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    return (
        candidates.groupBy("id", "neighbour_id")
        .agg(F.min("distance").alias("distance"))
        .select("id", rank.alias("neighbour_rank"), "neighbour_id", "distance")
        .where(col("neighbour_rank") <= k)
    )


def _find_z_order_candidates(points: DataFrame, k: int) -> DataFrame:
    """For each point and Z-order curve, return the ``k`` nearest points in a window on that curve."""
    # Scale by percentiles so that a few outliers cannot reduce the curves' resolution.
    point_count, low, high = points.agg(
        count("*"),
        percentile_approx(least(*"xyz"), 0.002),
        percentile_approx(greatest(*"xyz"), 0.998),
    ).first()
    low, extent = (low, high - low) if point_count and low < high else (0.0, 1.0)
    scaled = [
        expr(f"least(greatest(({axis} - {low}D) / {extent}D, 0), 1)") for axis in "xyz"
    ]
    max_offset = k * _CANDIDATES_PER_NEIGHBOUR
    max_useful_partitions = point_count // max(_MIN_POINTS_PER_TASK, max_offset)
    min_partitions = point_count // _MAX_POINTS_PER_TASK + 1
    num_partitions = max(
        min(max_useful_partitions, shuffle_partitions(points.sparkSession)),
        min_partitions,
    )

    def find_partition_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        partition = pa.concat_batches(batches)
        ids = partition["id"]
        xyz = np.column_stack([partition[axis].to_numpy() for axis in "xyz"])
        distances = np.full((len(partition), 2 * max_offset + 1), np.inf)
        for offset in range(1, max_offset + 1):
            pair_distances = np.linalg.norm(xyz[offset:] - xyz[:-offset], axis=1)
            distances[:-offset, max_offset + offset] = distances[
                offset:, max_offset - offset
            ] = pair_distances
        row_idx = np.repeat(np.arange(len(partition)), k)
        col_idx = np.argpartition(distances, k, axis=1)[:, :k].ravel()
        is_valid = np.isfinite(distances[row_idx, col_idx])
        row_idx = row_idx[is_valid]
        col_idx = col_idx[is_valid]
        columns = [
            ids.take(row_idx),
            ids.take(row_idx + col_idx - max_offset),
            distances[row_idx, col_idx],
        ]
        yield pa.record_batch(columns, names=["id", "neighbour_id", "distance"])

    def find_curve_candidates(shifts: Sequence[float]) -> DataFrame:
        z_value = _z_order(
            [(value + shift) / 2 for value, shift in zip(scaled, shifts, strict=True)]
        )
        return (
            points.withColumn("place", z_value)
            .repartitionByRange(num_partitions, "place", *"xyz", "id")
            .sortWithinPartitions("place", *"xyz", "id")
            .mapInArrow(
                find_partition_candidates,
                "id string, neighbour_id string, distance double",
            )
        )

    return union_all(*map(find_curve_candidates, _CURVE_SHIFTS))


def _z_order(coordinates: Sequence[Column]) -> Column:
    """Compute the Z-order (Morton) code by interleaving the bits of three coordinates in [0, 1).

    Parsing a number's binary digits as octal inserts two zero bits between them.
    """
    cells = (floor(coordinate * 2**_BITS_PER_AXIS) for coordinate in coordinates)
    return sum(
        conv(F.bin(cell), 8, 10).cast("bigint") * 2**i for i, cell in enumerate(cells)
    )


def _find_closer_neighbours(candidates: DataFrame, points: DataFrame) -> DataFrame:
    """For each point, return all neighbours that are closer than its farthest candidate."""
    radius, cell_size = col("radius"), col("side")
    radii = (
        candidates.groupBy("id")
        .agg(F.max("distance").alias("radius"))
        .where(radius > TIE_TOLERANCE)
    )
    # Cell sizes are powers of two above the search diameter, so a query spans at most two cells per axis.
    search_regions = radii.withColumn("side", F.pow(2, ceil(log2(radius * 2.01))))
    cell_sizes = search_regions.agg(collect_set(cell_size)).first()[0]

    def to_cell_index(coordinate: Column) -> Column:
        # Adding zero normalises -0.0 to 0.0, so that each cell has a single join key.
        return rint(coordinate / cell_size) + 0.0

    queries = search_regions.join(points, "id")
    indexed_points = points.toDF("neighbour_id", "other_x", "other_y", "other_z")
    indexed_points = indexed_points.withColumn(
        "side", explode(lit(cell_sizes).cast("array<double>"))
    )
    for axis in "xyz":
        cell_bounds = array(
            *(to_cell_index(col(axis) + sign * radius) for sign in (-1, 1))
        )
        queries = queries.withColumn(
            f"cell_{axis}", explode(array_distinct(cell_bounds))
        )
        indexed_points = indexed_points.withColumn(
            f"cell_{axis}", to_cell_index(col(f"other_{axis}"))
        )

    distance = sqrt(sum((col(axis) - col(f"other_{axis}")) ** 2 for axis in "xyz"))
    return (
        skew_join(
            indexed_points, queries, ["side", "cell_x", "cell_y", "cell_z"], "inner"
        )
        .where((distance < radius - TIE_TOLERANCE) & (col("id") != col("neighbour_id")))
        .select("id", "neighbour_id", distance.alias("distance"))
    )
