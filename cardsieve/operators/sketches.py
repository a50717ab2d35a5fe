"""Single-pass approximate column statistics using mergeable sketches. Each task shuffles one sketch per column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numbers import finite_or_default
from cardsieve.functions.sqltext import literal, literal_array, quoted
from cardsieve.operators.reshape import (
    Table,
    column_groups,
    column_name,
    floating_columns,
    reindex_by_columns,
    melt,
    with_expressions,
)

# These sizes give a standard error below 0.01% for quantile ranks (KLL) and of 0.8% for distinct counts (HLL).
_KLL_SIZE = 16_384
_LOG2_REGISTERS = 14


def approx_quantiles(
    table: Table,
    columns: Sequence[str],
    probabilities: Sequence[float],
    alias: str = "column_name",
) -> DataFrame:
    """Return each column's exact finite count ``n_values`` and approximate ``quantiles`` (null if the count is 0)."""
    dfs = [df for df in column_groups(table) if set(df.columns) & set(columns)]
    sketches_df = melt([_build_quantile_sketches(df, columns) for df in dfs], columns)
    merged_df = sketches_df.groupBy("column_no").agg(
        F.expr("kll_merge_agg_double(value) AS sketch")
    )
    summary_df = merged_df.withColumn(
        "n_values", F.kll_sketch_get_n_double("sketch")
    ).selectExpr(
        "column_no",
        "n_values",
        f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, {literal_array(probabilities)}), NULL) AS quantiles",
    )
    return reindex_by_columns(summary_df, columns, alias).fillna(0, "n_values")


def _build_quantile_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one row of KLL sketches per core. Sketches are large, so avoid merging all partitions in one task."""
    selected = [quoted(name) for name in df.columns if name in columns]
    merge_key = f"spark_partition_id() % {df.sparkSession.sparkContext.defaultParallelism} AS _merger"
    finite_df = df.selectExpr(
        merge_key,
        *(f"{finite_or_default(f'double({name})')} AS {name}" for name in selected),
    )
    sketch_exprs = (
        F.expr(f"kll_sketch_agg_double({name}, {_KLL_SIZE}) AS {name}")
        for name in selected
    )
    return finite_df.groupBy("_merger").agg(*sketch_exprs)


def approx_level_counts(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return each categorical column's exact non-missing count ``n_values`` and estimated cardinality ``n_levels``."""
    cleaned_dfs = [
        with_expressions(
            df, {name: finite_or_default(quoted(name)) for name in floating_columns(df)}
        )
        for df in column_groups(table)
    ]
    # Hashing gives strings and numeric codes a common type, and preserves empty strings, which the sketch would skip.
    hashes_df = melt(
        cleaned_dfs, columns, "if({0} IS NULL, NULL, xxhash64({0}))"
    ).filter("value IS NOT NULL")
    summary_df = hashes_df.groupBy("column_no").agg(
        F.expr("count(*) AS n_values"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(value, {_LOG2_REGISTERS})) AS n_levels"
        ),
    )
    return reindex_by_columns(summary_df, columns).fillna(0)


def approx_frequent(table: Table, columns: Sequence[str], support: float) -> DataFrame:
    """Find the frequent levels of string columns whose nulls have already been filled.

    Returns every level that occurs in more than a ``support`` fraction of the rows, and none below half that. The
    sketch is sized to keep the error in each ``level_share`` below a quarter of ``support``.
    """
    top_k_expr = f"approx_top_k(value, {math.ceil(2 / support)}, {math.ceil(20 / support)}) AS levels"
    summary_df = (
        melt(table, columns)
        .groupBy("column_no")
        .agg(F.expr("count(*) AS n_rows"), F.expr(top_k_expr))
    )
    return (
        summary_df.selectExpr(
            column_name(columns), "n_rows", "inline(levels) AS (level_text, estimate)"
        )
        .selectExpr("column_name", "level_text", "estimate / n_rows AS level_share")
        .filter(f"level_share > {literal(0.75 * support)}")
    )
