"""Helpers for selecting columns by type and reshaping between wide, long and array layouts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from cardsieve.functions.numbers import finite_or_default, is_finite
from cardsieve.functions.sqltext import array_of, literal_array, quoted
from cardsieve.sources.schemas import COLUMN_FAMILIES, ID, LABEL

# A single DataFrame, or several holding different columns of the same rows. Per-column statistics accept either.
Table = DataFrame | Sequence[DataFrame]


def column_groups(table: Table) -> list[DataFrame]:
    return [table] if isinstance(table, DataFrame) else list(table)


def column_types(table: Table) -> dict[str, str]:
    return {name: dtype for df in column_groups(table) for name, dtype in df.dtypes}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _select_columns_by_type(table: Table, *dtypes: type[DataType]) -> list[str]:
    fields = [field for df in column_groups(table) for field in df.schema]
    return [
        field.name
        for field in fields
        if isinstance(field.dataType, dtypes) and field.name not in (ID, LABEL)
    ]


def numeric_columns(table: Table) -> list[str]:
    """Return the names of the numeric feature columns, excluding the id and the label."""
    return _select_columns_by_type(table, NumericType)


def floating_columns(table: Table) -> list[str]:
    return _select_columns_by_type(table, FloatType, DoubleType)


def text_columns(table: Table) -> list[str]:
    return _select_columns_by_type(table, StringType)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns`` for SQL expressions: replace existing columns in place and append new ones."""
    columns = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(*(f"{sql} AS {quoted(name)}" for name, sql in columns.items()))


def melt(
    table: Table,
    columns: Sequence[str],
    value_template: str = "{}",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per cell, with the ``keep`` columns, ``column_no`` (index into ``columns``) and ``value``.

    ``value_template`` is a SQL template with ``{}`` for the column. A single grouped aggregation over the result
    handles any number of columns in one pass, and compiles much faster than one aggregate per column.
    """
    melted_dfs, seen = [], set()
    for df in column_groups(table):
        new_columns = set(df.columns) - seen
        seen |= new_columns
        selected = {
            column_no: name
            for column_no, name in enumerate(columns)
            if name in new_columns
        }
        if selected:
            array_expr = array_of(
                value_template.format(quoted(name)) for name in selected.values()
            )
            # Pack into an array first so rows are narrow enough for Spark to fuse the explode with the next aggregate.
            # A non-outer explode would build each array a second time to check whether it is empty.
            packed_df = df.selectExpr(*keep, f"{array_expr} AS cells")
            exploded_df = packed_df.selectExpr(
                *keep, "posexplode_outer(cells) AS (slot, value)"
            )
            melted_dfs.append(
                exploded_df.selectExpr(
                    *keep, f"{literal_array(selected)}[slot] AS column_no", "value"
                )
            )
    if not melted_dfs:
        raise ValueError("none of the requested columns is in the table")
    return union_all(melted_dfs)


def melt_finite_values(
    table: Table, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Melt numeric columns as doubles, dropping null and non-finite values."""
    return melt(table, columns, "double({})", keep).filter(is_finite("value"))


def melt_nullable_values(
    table: Table, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Melt numeric columns as doubles, replacing non-finite values with null."""
    return melt(table, columns, "double({})", keep).selectExpr(
        *keep, "column_no", f"{finite_or_default('value')} AS value"
    )


def column_name(columns: Sequence[str], alias: str = "column_name") -> str:
    """Return SQL mapping ``column_no`` to its name. Grouping by integers is faster, so apply it after aggregating."""
    return f"{literal_array(columns)}[column_no] AS {alias}"


def reindex_by_columns(
    summary_df: DataFrame, columns: Sequence[str], alias: str = "column_name"
) -> DataFrame:
    """Replace ``column_no`` with the name in a per-column summary, adding a row of nulls for each missing column."""
    index_df = summary_df.sparkSession.range(
        0, len(columns), numPartitions=1
    ).selectExpr("int(id) AS column_no")
    measures = [name for name in summary_df.columns if name != "column_no"]
    return index_df.join(F.broadcast(summary_df), "column_no", "left").selectExpr(
        column_name(columns, alias), *measures
    )


def pack_numbered_columns(df: DataFrame) -> DataFrame:
    """Pack each complete family of numbered columns into one array column, at the position of its first member."""
    names = set(df.columns)
    columns = {name: quoted(name) for name in df.columns}
    for family, members in COLUMN_FAMILIES.items():
        if names.issuperset(members):
            columns[members[0]] = f"{array_of(members)} AS {family}"
            for member in members[1:]:
                del columns[member]
    return df.selectExpr(*columns.values())
