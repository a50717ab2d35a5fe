"""Skew handling for pairwise comparisons: split groups into bounded-size cells that still cover every pair of rows.

An oversized group is hash-partitioned into tiles, and each pair of tiles forms a cell. Other groups are a single cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import LookupTable, join_lookups

TILE_COLUMN = "tile"
CELL_COLUMNS = ("low_tile", "high_tile")


def replicate_to_cells(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    tile_size: int,
    size_expr: str = "1",
    settled: str = "false",
) -> DataFrame:
    """Replicate each row to every cell of its group that includes its tile, adding ``TILE_COLUMN`` and ``CELL_COLUMNS``.

    ``size_expr`` sums to about ``tile_size`` per tile, and ``id_column`` identifies rows within a group. Each pair is
    compared exactly once, provided that cells of two different tiles only compare rows across tiles. Two rows that both
    match the ``settled`` predicate need no comparison and are not paired in oversized groups. ``df`` is scanned more
    than once.
    """
    tile_counts_df = df.groupBy(*keys).agg(
        F.expr(f"ceil(sum(if({settled}, 0, {size_expr})) / {tile_size}) AS n_open"),
        F.expr(f"ceil(sum(if({settled}, {size_expr}, 0)) / {tile_size}) AS n_settled"),
    )
    skewed_groups = LookupTable.measured(
        tile_counts_df.filter("n_open + n_settled > 1"), keys
    )
    joined_df = join_lookups(df, skewed_groups, how="left", spread_by=id_column).fillna(
        {"n_open": 1, "n_settled": 0}
    )
    row_hash = f"xxhash64({id_column}, 'tile')"
    tile_expr = f"if(({settled}) AND n_settled > 0, n_open + pmod({row_hash}, n_settled), pmod({row_hash}, n_open))"
    return (
        joined_df.filter("n_open > 0")
        .withColumn(TILE_COLUMN, F.expr(tile_expr))
        .withColumn(
            "partner",
            F.expr(
                f"explode(sequence(0, n_open - 1 + if({TILE_COLUMN} < n_open, n_settled, 0)))"
            ),
        )
        .select(
            *df.columns,
            TILE_COLUMN,
            F.least(TILE_COLUMN, "partner"),
            F.greatest(TILE_COLUMN, "partner"),
        )
        .toDF(*df.columns, TILE_COLUMN, *CELL_COLUMNS)
    )
