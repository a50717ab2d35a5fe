"""Level counts for categorical columns. Strings are compared exactly, and the empty string is a valid level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.config import TrainingConfig
from cardsieve.functions.numbers import floor_share
from cardsieve.operators.cleaning import MISSING_LEVEL, fill_null_text
from cardsieve.operators.reshape import (
    Table,
    column_groups,
    column_name,
    melt,
    text_columns,
)
from cardsieve.sources.batch_log import BatchLog

RARE_SHARE = TrainingConfig.rare_share
LEVEL_KEY = ["column_name", "level_text"]
COUNTS_SCHEMA = "column_name string, level_text string, n_rows bigint"


def fill_null_levels(
    table: Table, missing_level: str = MISSING_LEVEL
) -> list[DataFrame]:
    """Return the table's column groups with null strings replaced by ``missing_level``."""
    return [
        fill_null_text(group_df, missing_level) for group_df in column_groups(table)
    ]


def count_levels(table: Table, columns: Sequence[str] | None = None) -> DataFrame:
    """Count ``n_rows`` per ``column_name`` and ``level_text``, including nulls. Defaults to all string columns."""
    columns = text_columns(table) if columns is None else columns
    counts_df = melt(table, columns).groupBy("column_no", "value").count()
    return counts_df.selectExpr(
        column_name(columns), "value AS level_text", "count AS n_rows"
    )


def is_frequent(
    count_expr: str, total: int | str, rare_share: float = RARE_SHARE
) -> str:
    """Build a SQL predicate for a count strictly above ``rare_share`` of ``total``, using integer arithmetic."""
    return f"({count_expr} > {floor_share(f'bigint({total})', rare_share)})"


def get_total_row_count(counts_df: DataFrame) -> int:
    """Return the number of source rows that the level counts were computed from."""
    totals = counts_df.groupBy("column_name").sum("n_rows").collect()
    return max((total for _, total in totals), default=0)


def with_shares(counts_df: DataFrame, n_rows: int) -> DataFrame:
    """Add each level's fraction of ``n_rows``, and a flag for whether the encoders keep the level."""
    return counts_df.selectExpr(
        "*",
        f"n_rows / {n_rows}L AS level_share",
        f"{is_frequent('n_rows', n_rows)} AS kept",
    )


def join_level_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Combine two sets of level counts into the columns ``n_before`` and ``n_after``, with 0 for absent levels."""
    combined_df = before_df.selectExpr(
        *LEVEL_KEY, "n_rows AS n_before", "0L AS n_after"
    ).union(after_df.selectExpr(*LEVEL_KEY, "0L", "n_rows"))
    return combined_df.groupBy(*LEVEL_KEY).agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    )


def merge_level_counts(
    spark: SparkSession, path: str, batch: Table, batch_no: int
) -> DataFrame:
    """Merge a batch into the level counts stored at ``path``, and return the cumulative counts as of that batch.

    Batches must arrive in order. Each builds on the previous version, so replaying a batch is idempotent.
    """
    batch_log = BatchLog(spark, path, COUNTS_SCHEMA)
    counts_df = batch_log.latest(before=batch_no).union(
        count_levels(fill_null_levels(batch))
    )
    return batch_log.write(
        counts_df.groupBy(*LEVEL_KEY).agg(F.sum("n_rows").alias("n_rows")), batch_no
    )
