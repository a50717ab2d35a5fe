"""Encoders for categorical columns: rare-level grouping and frequency encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.features.levels import RARE_SHARE, count_levels, is_frequent
from cardsieve.functions.numbers import finite_or_default
from cardsieve.functions.sqltext import literal, map_values, quoted
from cardsieve.operators.cleaning import MISSING_LEVEL, fill_null_text, coalesce_text
from cardsieve.operators.joins import (
    BROADCAST_BYTES,
    LookupTable,
    join_lookups,
    estimate_row_bytes,
)
from cardsieve.operators.reshape import (
    Table,
    column_groups,
    column_name,
    melt,
    text_columns,
    union_all,
    with_expressions,
)
from cardsieve.sources.model_store import load_model_table, save_model_table
from cardsieve.sources.tables import table_path, write_table
from cardsieve.sources.workspace import materialize

# Placeholder for all rare and unseen levels.
RARE_LEVEL = "__rare__"


def frequency_column_name(name: str) -> str:
    return f"{name}_freq"


def _count_non_nulls(table: Table, columns: Sequence[str]) -> dict[str, int]:
    """Count the non-null values in each column."""
    group_dfs, counts = column_groups(table), {}
    for group_df in group_dfs:
        if nullable_cols := [
            field.name
            for field in group_df.schema
            if field.nullable and field.name in columns
        ]:
            counts |= zip(
                nullable_cols,
                group_df.selectExpr(
                    *(f"count({quoted(name)})" for name in nullable_cols)
                ).first(),
            )
    return (
        counts
        if len(counts) == len(columns)
        else dict.fromkeys(columns, group_dfs[0].count()) | counts
    )


@dataclass(frozen=True)
class RareLevelGrouper:
    """Keeps each column's frequent levels and maps all others, including unseen levels and null, to ``RARE_LEVEL``.

    ``shares`` holds the relative frequency of each column's frequent levels and of its rare level. Fewer than
    ``1 / rare_share`` levels can be frequent, so the mapping is small enough to inline as SQL expressions.
    """

    shares: dict[str, dict[str, float]]
    missing_level: str = MISSING_LEVEL

    @classmethod
    def fit(
        cls,
        table: Table,
        columns: Sequence[str] | None = None,
        rare_share: float = RARE_SHARE,
    ) -> RareLevelGrouper:
        """Fit on ``columns`` (default: all string columns). Nulls are ignored; fill them first to make them a level."""
        columns = text_columns(table) if columns is None else columns
        if not columns:
            return cls({})
        totals = _count_non_nulls(table, columns)
        frequent_filter = is_frequent(
            "n_rows", map_values("column_name", totals, 0), rare_share
        )
        frequent_levels = (
            count_levels(table, columns)
            .filter(f"{frequent_filter} AND level_text != {literal(RARE_LEVEL)}")
            .collect()
        )
        counts = {name: {RARE_LEVEL: totals[name]} for name in columns}
        for name, level, n_rows in frequent_levels:
            counts[name][level] = n_rows
            counts[name][RARE_LEVEL] -= n_rows
        return cls(
            {
                name: _counts_to_sorted_shares(level_counts)
                for name, level_counts in counts.items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every infrequent or unseen level with ``RARE_LEVEL``."""
        grouping_exprs = {
            name: f"if({quoted(name)} IN ({', '.join(map(literal, levels))}), {quoted(name)}, {literal(RARE_LEVEL)})"
            for name, levels in self.shares.items()
        }
        return with_expressions(df, grouping_exprs)

    def frequencies(self) -> dict[str, str]:
        """Return the SQL for each ``<name>_freq`` column: the level's frequency after null filling and grouping."""
        return {
            frequency_column_name(name): map_values(
                coalesce_text(quoted(name), self.missing_level),
                level_freqs,
                level_freqs.get(RARE_LEVEL, 0.0),
            )
            for name, level_freqs in self.shares.items()
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Fill nulls, group rare levels and add float32 frequencies. Assumes fitting on null-filled strings."""
        freq_exprs = {
            name: f"float({expr})" for name, expr in self.frequencies().items()
        }
        return self.transform(
            fill_null_text(with_expressions(df, freq_exprs), self.missing_level)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        levels = [
            (name, level, freq)
            for name, level_freqs in self.shares.items()
            for level, freq in level_freqs.items()
        ]
        rows = [
            (level_idx, *level, self.missing_level)
            for level_idx, level in enumerate(levels)
        ]
        save_model_table(spark, model_dir, "model_level", rows)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RareLevelGrouper:
        freqs_by_column, missing_level = {}, MISSING_LEVEL
        for row in load_model_table(spark, model_dir, "model_level").to_pylist():
            freqs_by_column.setdefault(row["column_name"], {})[row["level_text"]] = row[
                "level_share"
            ]
            if row["missing_level"] is not None:
                missing_level = row["missing_level"]
        return cls(freqs_by_column, missing_level)


def _counts_to_sorted_shares(counts: dict[str, int]) -> dict[str, float]:
    total = max(1, sum(counts.values()))
    return {
        level: counts[level] / total
        for level in sorted(counts, key=lambda level: (-counts[level], level))
    }


class FrequencyEncoder:
    """Adds ``<name>_freq``: the relative frequency of a row's level among the column's non-null training values.

    Missing values and unseen levels are encoded as 0. Cardinality is unbounded, so the counts stay in a DataFrame.

    Args:
        counts_df: A materialized DataFrame with ``column_no``, ``column_name``, ``column_type``, ``level_text`` and
            ``n_rows``. ``level_text`` is null for missing values.
    """

    _TABLE = "model_frequency"

    def __init__(self, counts_df: DataFrame) -> None:
        column_stats_df = counts_df.groupBy(
            "column_no", "column_name", "column_type"
        ).agg(
            F.expr("sum(if(level_text IS NULL, 0, n_rows)) AS n_values"),
            F.expr(
                f"sum({estimate_row_bytes(counts_df.select('level_text', 'n_rows'))}) AS n_bytes"
            ),
        )
        self._columns = sorted(column_stats_df.collect())
        n_values = map_values(
            "column_no",
            {column.column_no: column.n_values for column in self._columns},
            None,
        )
        self._shares = counts_df.withColumn(
            "level_share", F.expr(f"if(level_text IS NULL, 0D, n_rows / {n_values})")
        )

    @classmethod
    def fit(
        cls, table: Table, columns: Sequence[str] | None = None
    ) -> FrequencyEncoder:
        """Fit on ``columns``, which may include numeric codes. Defaults to all string columns."""
        columns = text_columns(table) if columns is None else columns
        count_dfs = []
        for group_df in column_groups(table):
            for dtype in sorted(
                {dtype for name, dtype in group_df.dtypes if name in columns}
            ):
                melted_df = melt(
                    group_df.select(
                        *(
                            quoted(name)
                            for name, col_dtype in group_df.dtypes
                            if col_dtype == dtype
                        )
                    ),
                    columns,
                )
                level_col = F.expr(
                    finite_or_default("value")
                    if dtype in ("float", "double")
                    else "value"
                ).alias("level")
                output_exprs = (
                    f"{literal(dtype)} AS column_type",
                    "string(level) AS level_text",
                    "count AS n_rows",
                )
                count_dfs.append(
                    melted_df.groupBy("column_no", level_col)
                    .count()
                    .selectExpr("column_no", *output_exprs)
                )
        # Sort by column_no so that the lookup for one column can skip the other columns' Parquet pages.
        return cls(
            materialize(
                union_all(count_dfs)
                .selectExpr(column_name(columns), "*")
                .sortWithinPartitions("column_no")
            )
        )

    @property
    def output_columns(self) -> list[str]:
        return [frequency_column_name(column.column_name) for column in self._columns]

    def transform(
        self, df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Add the frequency columns. Lookup tables are broadcast, smallest first, up to ``broadcast_bytes`` in total."""
        lookups = []
        for column_idx, name, dtype, _, n_bytes in sorted(
            self._columns, key=lambda column: column.n_bytes
        ):
            broadcast_bytes -= n_bytes
            lookup_df = self._shares.filter(f"column_no = {column_idx}").selectExpr(
                f"try_cast(level_text AS {dtype}) AS {quoted(name)}",
                f"float(level_share) AS {quoted(frequency_column_name(name))}",
            )
            lookups.append(
                LookupTable(lookup_df, [name], is_small=broadcast_bytes >= 0)
            )
        freq_exprs = (
            f"coalesce({name}, float(0)) AS {name}"
            for name in map(quoted, self.output_columns)
        )
        return join_lookups(df, *lookups, how="left").selectExpr(
            *map(quoted, df.columns), *freq_exprs
        )

    def save(self, model_dir: str) -> None:
        write_table(self._shares, model_dir, self._TABLE)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FrequencyEncoder:
        return cls(spark.read.parquet(table_path(model_dir, cls._TABLE)))
