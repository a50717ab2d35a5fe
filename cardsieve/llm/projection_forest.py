"""Near-duplicate vector detection using a forest of random-projection spill trees (Dasgupta and Sinha, 2013).

Each node splits its vectors on a random hyperplane, and vectors close to the hyperplane go to both children. The
hyperplane is derived from the node id, so trees are never stored: Spark counts the vectors per node, and tasks split
the oversized nodes. Vectors are compared exactly within each leaf. A pair is counted only in the first leaf that
contains both vectors, so a leaf can return a count and one link per vector instead of every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.vectors import to_matrix
from cardsieve.llm.cells import CELL_COLUMNS, TILE_COLUMN, replicate_to_cells
from cardsieve.llm.components import connected_components
from cardsieve.llm.words import splitmix64
from cardsieve.operators.joins import LookupTable, join_lookups
from cardsieve.sources.workspace import materialize

_N_PLANES = 1024

# Each pass splits an oversized node by as many levels as its size requires. A node still oversized after the last
# pass is a dense cluster that hyperplanes rarely separate; it remains a single leaf and is compared tile by tile.
_SPLIT_PASSES = 3
_DESCENT_BATCH_SIZE = 512


@dataclass(frozen=True)
class SpillForestConfig:
    """Configuration for the spill forest search.

    ``spill`` is the margin on each side of a hyperplane, in standard deviations of a unit vector's projection. Trees are
    added beyond ``min_trees`` as they get deeper, so that a pair at the threshold is found with probability ``recall``.
    """

    min_trees: int = 8
    leaf_size: int = 512
    spill: float = 0.1
    recall: float = 0.99
    seed: int = 42

    def n_trees(self, threshold: float, n_vectors: int) -> int:
        """Return the number of trees needed to reach ``recall``.

        A hyperplane separates a pair only if the projections lie on opposite sides, both beyond the margin.
        """
        normal = NormalDist()
        distance = math.sqrt(max(2 - 2 * threshold, 1e-12))
        gap = 2 * self.spill / distance
        separation_prob = (
            2 * normal.pdf(0) * distance * (normal.pdf(gap) - gap * normal.cdf(-gap))
        )
        depth = (
            math.log(max(n_vectors / self.leaf_size, 1), 1 / normal.cdf(self.spill))
            + _SPLIT_PASSES
        )
        miss_prob = max(1 - (1 - separation_prob) ** depth, 1e-12)
        return max(self.min_trees, math.ceil(math.log(1 - self.recall, miss_prob)))


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    within: str | None = None,
    forest: SpillForestConfig = SpillForestConfig(),
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id`` (the
    minimum id in the component) and ``kept``. Vectors are compared only if they have the same dimension and the same
    non-null value in the ``within`` column. A vector that is null, empty or zero, or contains a null or non-finite
    value, is never linked. Exact duplicates are searched once. Rows with the same id are deduplicated to the valid
    vector with the smallest hash, and rows with a null id are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = materialize(_deduplicate_vectors(vectors, within))
    grouped = rows.filter("digest IS NOT NULL").groupBy("digest", "group")
    points = materialize(
        grouped.agg(
            *map(
                F.expr,
                (
                    "min(vec_id) AS id",
                    "count(*) AS n_copies",
                    "first(vector) AS vector",
                ),
            )
        )
    )
    matches = materialize(
        _compare_in_leaves(
            points, _assign_leaves(points, threshold, forest), threshold, forest
        )
    )

    link_counts = matches.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(matches.select("id", "least_id")).toDF(
        "id", "component_id"
    )
    by_digest = points.join(
        link_counts.join(components, "id"), "id", "left"
    ).selectExpr(
        "digest",
        "n_copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
    )
    link_lookup = LookupTable.measured(by_digest.filter("n_links > 0"), ["digest"])
    return (
        join_lookups(
            rows.select("vec_id", "digest"), link_lookup, how="left", spread_by="vec_id"
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def _deduplicate_vectors(vectors: DataFrame, within: str | None) -> DataFrame:
    """Return one row per id with its ``group``, its ``vector`` and, if they are valid, a 128-bit ``digest`` of both."""
    group = vectors[within] if within else F.lit(0)
    rows = vectors.select(F.col("vec_id").cast("bigint"), group, "embedding").toDF(
        "vec_id", "group", "vector"
    )
    is_valid = "group IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    digest = f"if({is_valid}, concat(hex(xxhash64(0, group, vector)), '-', hex(xxhash64(1, group, vector))), NULL)"
    hashed = rows.filter("vec_id IS NOT NULL").withColumn("digest", F.expr(digest))
    row_number = F.expr(
        "row_number() OVER (PARTITION BY vec_id ORDER BY digest NULLS LAST)"
    )
    return hashed.withColumn("choice", row_number).filter("choice = 1").drop("choice")


def _assign_leaves(
    points: DataFrame, threshold: float, forest: SpillForestConfig
) -> DataFrame:
    """Return one (``id``, ``node``) row for each leaf that a vector reaches, across all trees."""

    def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                planes = np.random.default_rng(forest.seed).standard_normal(
                    (_N_PLANES, dim)
                )
                rows = batch.filter(dims == dim)
                for start in range(0, len(rows), _DESCENT_BATCH_SIZE):
                    yield _descend(
                        rows.slice(start, _DESCENT_BATCH_SIZE), planes, forest.spill
                    )

    trees = F.explode(
        F.sequence(F.lit(1), F.lit(forest.n_trees(threshold, points.count())))
    ).alias("tree")
    assignments = points.select("*", trees).selectExpr(
        "id", "xxhash64(tree, size(vector), group) AS node"
    )
    for _ in range(_SPLIT_PASSES):
        node_sizes = (
            assignments.groupBy("node")
            .count()
            .filter(F.col("count") > forest.leaf_size)
        )
        levels_expr = f"ceil(log2(count / {forest.leaf_size})) AS levels"
        oversized_nodes = LookupTable.measured(
            node_sizes.selectExpr("node", levels_expr), ["node"]
        )
        if oversized_nodes.table.isEmpty():
            break
        with_levels = join_lookups(
            assignments, oversized_nodes, how="left", spread_by="id"
        )
        to_split = (
            with_levels.filter("levels > 0")
            .groupBy("id")
            .agg(F.collect_list(F.struct("node", "levels")).alias("due"))
        )
        reassigned = (
            points.select("id", "vector")
            .join(to_split, "id")
            .mapInArrow(split_nodes, "id bigint, node bigint")
        )
        assignments = materialize(
            with_levels.filter("levels IS NULL").select("id", "node").union(reassigned)
        )
    return assignments


def _descend(rows: pa.RecordBatch, planes: np.ndarray, spill: float) -> pa.RecordBatch:
    """Route each vector down from every node in its ``due`` list by that node's number of levels."""
    unit_vectors = _l2_normalize(rows["vector"])
    to_split = rows["due"].flatten()
    row_indices = np.repeat(
        np.arange(len(rows)), rows["due"].value_lengths().to_numpy()
    )
    nodes = to_split.field("node").to_numpy().view(np.uint64)
    levels = to_split.field("levels").to_numpy()
    leaf_row_indices, leaves = [], []
    while len(nodes):
        projections = np.einsum(
            "ij,ij->i", unit_vectors[row_indices], planes[nodes % np.uint64(_N_PLANES)]
        )
        left = np.flatnonzero(projections < spill)
        right = np.flatnonzero(projections >= -spill)
        parents = np.concatenate([left, right])
        row_indices = row_indices[parents]
        levels = levels[parents] - 1
        nodes = splitmix64(np.concatenate([nodes[left], ~nodes[right]]))
        leaf_row_indices.append(row_indices[levels == 0])
        leaves.append(nodes[levels == 0])
        row_indices = row_indices[levels > 0]
        nodes = nodes[levels > 0]
        levels = levels[levels > 0]
    ids = rows["id"].to_numpy()[np.concatenate(leaf_row_indices)]
    return pa.record_batch({"id": ids, "node": np.concatenate(leaves).view(np.int64)})


def _compare_in_leaves(
    points: DataFrame, leaves: DataFrame, threshold: float, forest: SpillForestConfig
) -> DataFrame:
    """Return the link count (including duplicates) and minimum reachable id for each ``id`` and cell with new links."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        unit_vectors = _l2_normalize(cell["vector"])
        tiles = cell[TILE_COLUMN].to_numpy()
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        adjacency |= adjacency.T
        if cell[CELL_COLUMNS[0]][0] != cell[CELL_COLUMNS[1]][0]:
            adjacency &= tiles[:, None] != tiles
        linked = np.flatnonzero(adjacency.any(axis=1))
        adjacency = adjacency[np.ix_(linked, linked)] & ~_pairwise_overlap(
            cell["earlier"].take(linked).combine_chunks()
        )
        ids = cell["id"].to_numpy()[linked]
        counts = adjacency @ cell["n_copies"].to_numpy()[linked]
        return pa.table(
            {
                "id": ids,
                "n_links": counts,
                "least_id": _min_component_ids(ids, adjacency),
            }
        ).filter(counts > 0)

    leaves_by_id = leaves.groupBy("id").agg(
        F.sort_array(F.collect_set("node")).alias("nodes")
    )
    members = points.join(leaves_by_id, "id").selectExpr(
        "*", "posexplode(nodes) AS (leaf_no, node)"
    )
    members = members.selectExpr(
        "node",
        "group",
        "id",
        "n_copies",
        "vector",
        "slice(nodes, 1, leaf_no) AS earlier",
    )
    cells = replicate_to_cells(members, ["node"], "id", 2 * forest.leaf_size)
    return cells.groupBy("node", "group", *CELL_COLUMNS).applyInArrow(
        compare_cell, "id bigint, n_links bigint, least_id bigint"
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_overlap(lists: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of lists have a value in common."""
    values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(lists), len(values)), bool)
    membership[pc.list_parent_indices(lists).to_numpy(), codes] = True
    shared = membership[:, membership.sum(axis=0) > 1].astype(np.float32)
    return shared @ shared.T > 0


def _min_component_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum id in the connected component of each row of a symmetric adjacency matrix."""
    min_ids = ids.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            min_ids[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_ids
