"""Local and distributed union-find (connected components) over integer ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from pitlens.operators.skew import skew_join
from pitlens.session import shuffle_partitions
from pitlens.storage import materialize

EDGE_SCHEMA = "node long, parent long"

# A task uses about 150 bytes per edge. The partition count is raised above the default if needed.
EDGES_PER_TASK = 1_000_000


class DisjointSets:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def union(self, left: np.ndarray | int, right: np.ndarray) -> None:
        """Merge the sets of each pair of elements, with full path compression."""
        while (self.roots[left] != self.roots[right]).any():
            endpoint_roots = self.roots[left], self.roots[right]
            np.minimum.at(
                self.roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def find_roots(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each ``node`` with the smallest id in its connected component as its ``parent``.

    ``edges`` has the same two columns and is read twice. The roots themselves get no row.

    Each task runs union-find on its partition and emits a star graph per set. Pointer jumping then
    links nodes to their grandparents, so overlapping stars merge in the next iteration. Edges are
    partitioned by node, never by parent, so a very large component does not cause skew.
    """
    num_partitions = math.ceil(edges.count() / links_per_task)
    partition_args = (
        (num_partitions, "node")
        if num_partitions > shuffle_partitions(edges.sparkSession)
        else ("node",)
    )
    while True:
        stars = materialize(
            edges.repartition(*partition_args).mapInArrow(
                _build_local_stars, EDGE_SCHEMA
            )
        )
        if _are_disjoint(stars):
            return stars
        edges = _jump_pointers(stars, stars.groupBy("node").agg(F.min("parent")))


def merge_roots(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a ``find_roots`` result with new edges, each joining the roots of two components."""
    new_roots = find_roots(edges)
    return _jump_pointers(roots, new_roots).union(new_roots)


def _jump_pointers(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's parent with its grandparent, where ``parents`` has one."""
    joined = skew_join(edges, parents.toDF("parent", "grandparent"), "parent")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.column_stack([batch["node"], batch["parent"]]) for batch in batches
    ]:
        ids, codes = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        sets = DisjointSets(len(ids))
        sets.union(codes[0::2], codes[1::2])
        parents = ids[sets.roots]
        yield pa.record_batch(
            {"node": ids[ids != parents], "parent": parents[ids != parents]}
        )


def _are_disjoint(stars: DataFrame) -> bool:
    """Check that no id has multiple parents, or both a parent and a child."""
    roles = stars.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    star_count = F.sum("is_child") + F.max(1 - col("is_child"))
    return (
        roles.groupBy("id").agg(star_count.alias("stars")).where("stars > 1").isEmpty()
    )
