"""Build sparse spanning edges that connect the similar rows of each group, without enumerating all similar pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.cells import CELL_COLUMNS, replicate_to_cells
from cardsieve.operators.joins import LookupTable, join_lookups
from cardsieve.sources.workspace import materialize

# Takes a row index and candidate row indices, and returns a boolean mask of the candidates similar to that row.
MatchFn = Callable[[int, np.ndarray], np.ndarray]

# Builds a MatchFn for a batch of rows from their payloads and shingle set sizes.
MatcherFactory = Callable[[Sequence[bytes], np.ndarray], MatchFn]

# Nominal row size. A tile holds fewer rows if their payloads are larger than this.
_ROW_BYTES = 8192


def spanning_links(
    members_df: DataFrame, matcher_factory: MatcherFactory, tile_rows: int
) -> DataFrame:
    """Return ID pairs that yield the same connected components as all similar pairs within each group.

    ``members_df`` has the columns ``group``, ``doc_id``, ``centrality``, ``n_shingles`` and ``payload``. In groups of
    more than ``tile_rows`` rows, each row is first compared map-side with the group's anchor (its most central row).
    Matching rows are marked ``settled``, so a group of any size needs no further comparisons if all its rows match.
    The remaining rows are compared with every row in the group, tile by tile.
    """
    size_col = "n_bytes"
    tile_bytes = tile_rows * _ROW_BYTES
    members_df = materialize(
        members_df.withColumn(
            size_col, F.expr(f"greatest(length(payload), {_ROW_BYTES})")
        )
    )
    group_sizes_df = members_df.groupBy("group").agg(F.sum(size_col).alias("total"))
    large_groups = LookupTable.measured(
        group_sizes_df.filter(F.col("total") > tile_bytes), ["group"]
    )
    sized_df = join_lookups(members_df, large_groups, how="left", spread_by="doc_id")
    anchored_df = materialize(
        _match_against_anchors(
            sized_df.filter("total IS NOT NULL").drop("total"), matcher_factory
        )
    )

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        ids = cell["doc_id"].to_numpy()
        match_fn = matcher_factory(
            cell["payload"].to_pylist(), cell["n_shingles"].to_numpy()
        )
        component_ids = _bfs_component_ids(ids, cell["settled"].to_numpy(), match_fn)
        return pa.table(
            {
                "doc_id": ids[ids != component_ids],
                "other_id": component_ids[ids != component_ids],
            }
        )

    columns = ["group", "doc_id", "n_shingles", "payload"]
    tiled_df = replicate_to_cells(
        anchored_df, ["group"], "doc_id", tile_bytes, size_col, "settled"
    ).select(*columns, "settled", *CELL_COLUMNS)
    untiled_df = sized_df.filter("total IS NULL").selectExpr(
        *columns, "false", "0L", "0L"
    )
    edges_df = (
        tiled_df.union(untiled_df)
        .groupBy("group", *CELL_COLUMNS)
        .applyInArrow(build_cell_edges, "doc_id bigint, other_id bigint")
    )
    return edges_df.union(anchored_df.filter("settled").select("doc_id", "anchor_id"))


def _match_against_anchors(
    members_df: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Add each group's ``anchor_id`` and a ``settled`` flag that is true if the row matches that anchor."""

    @F.arrow_udf("boolean")
    def matches_anchor(
        payload: pa.Array, size: pa.Array, anchor: pa.Array, anchor_size: pa.Array
    ) -> pa.Array:
        size_pairs = np.column_stack([size.to_numpy(), anchor_size.to_numpy()])
        anchor_idx = np.array([1])
        match_fns = (
            matcher_factory([left.as_py(), right.as_py()], sizes)
            for left, right, sizes in zip(payload, anchor, size_pairs)
        )
        return pa.array(
            [bool(match_fn(0, anchor_idx)[0]) for match_fn in match_fns], pa.bool_()
        )

    most_central = F.max(
        F.struct("centrality", "doc_id", "n_shingles", "payload")
    ).alias("anchor")
    anchors_df = (
        members_df.groupBy("group")
        .agg(most_central)
        .selectExpr(
            "group",
            "anchor.doc_id AS anchor_id",
            "anchor.n_shingles AS anchor_size",
            "anchor.payload AS anchor_payload",
        )
    )
    joined_df = join_lookups(
        members_df, LookupTable.measured(anchors_df, ["group"]), spread_by="doc_id"
    )
    is_anchor_match = matches_anchor(
        "payload", "n_shingles", "anchor_payload", "anchor_size"
    )
    return joined_df.select(
        *members_df.columns, "anchor_id", is_anchor_match.alias("settled")
    )


def _bfs_component_ids(
    ids: np.ndarray, is_anchor_match: np.ndarray, match_fn: MatchFn
) -> np.ndarray:
    """Label each row of a cell with the minimum ID in its connected component, using breadth-first search.

    Rows that match the anchor are treated as already connected to each other.
    """
    component_ids = ids.copy()
    unvisited = np.flatnonzero(~is_anchor_match)
    frontier = np.flatnonzero(is_anchor_match)
    while len(unvisited):
        if not len(frontier):
            frontier, unvisited = unvisited[:1], unvisited[1:]
        component = frontier
        while len(frontier) and len(unvisited):
            is_reached = _match_frontier(frontier, unvisited, match_fn)
            frontier = unvisited[is_reached]
            unvisited = unvisited[~is_reached]
            component = np.concatenate([component, frontier])
        component_ids[component] = ids[component].min()
    return component_ids


def _match_frontier(
    frontier: np.ndarray, unvisited: np.ndarray, match_fn: MatchFn
) -> np.ndarray:
    """Return a mask of the unvisited rows that match any frontier row. Loops over the shorter array to reduce calls."""
    if len(unvisited) < len(frontier):
        return np.array([match_fn(row, frontier).any() for row in unvisited])
    return np.any([match_fn(row, unvisited) for row in frontier], axis=0)
