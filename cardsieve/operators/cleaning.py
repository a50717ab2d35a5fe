"""Numeric downcasting and missing-value imputation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.config import TrainingConfig
from cardsieve.functions.numbers import finite_or_default, nan_to_null
from cardsieve.functions.sqltext import literal, literal_array, quoted
from cardsieve.operators.quantiles import exact_medians
from cardsieve.operators.reshape import (
    Table,
    column_name,
    column_types,
    floating_columns,
    melt_nullable_values,
    numeric_columns,
    text_columns,
    with_expressions,
)
from cardsieve.session import run_concurrently
from cardsieve.sources.model_store import load_model_table, save_model_table
from cardsieve.sources.schemas import LABEL

# Placeholder category for null strings.
MISSING_LEVEL = TrainingConfig.missing_level


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    return with_expressions(
        df, {name: nan_to_null(quoted(name)) for name in floating_columns(df)}
    )


def _fits_int32(min_expr: str, max_expr: str) -> str:
    return f"coalesce({min_expr} >= {-(2**31)} AND {max_expr} < {2**31}, true)"


def downcast_floats(df: DataFrame) -> DataFrame:
    """Cast every double column to a 32-bit float."""
    return with_expressions(
        df,
        {
            name: f"float({quoted(name)})"
            for name, dtype in df.dtypes
            if dtype == "double"
        },
    )


def downcast_integers(df: DataFrame) -> DataFrame:
    """Cast each bigint column to int if all its values fit in 32 bits."""
    bigint_cols = [name for name, dtype in df.dtypes if dtype == "bigint"]
    if not bigint_cols:
        return df
    fit_flags = df.selectExpr(
        *(
            _fits_int32(f"min({quoted(name)})", f"max({quoted(name)})")
            for name in bigint_cols
        )
    ).first()
    return with_expressions(
        df,
        {
            name: f"int({quoted(name)})"
            for name, fits in zip(bigint_cols, fit_flags)
            if fits
        },
    )


def upcast_integers(df: DataFrame) -> DataFrame:
    """Cast int columns to bigint, undoing ``downcast_integers`` for outputs whose schema must not depend on the data."""
    return with_expressions(
        df,
        {
            name: f"bigint({quoted(name)})"
            for name, dtype in df.dtypes
            if dtype == "int"
        },
    )


def build_downcast_report(table: Table) -> DataFrame:
    """Report each 64-bit column's downcast type, its finite range and the number of values that would change."""
    dtypes = {
        name: dtype
        for name, dtype in column_types(table).items()
        if dtype in ("bigint", "double")
    }
    values_df = melt_nullable_values(table, list(dtypes))
    stats_df = values_df.groupBy("column_no").agg(
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("count_if(value != double(float(value))) AS n_rounded"),
    )
    integer_type = f"if({_fits_int32('min_value', 'max_value')}, 'int', 'bigint')"
    return stats_df.withColumn(
        "source_type", F.expr(f"{literal_array(dtypes.values())}[column_no]")
    ).selectExpr(
        column_name(list(dtypes)),
        "source_type",
        f"if(source_type = 'double', 'float', {integer_type}) AS target_type",
        "min_value",
        "max_value",
        "if(source_type = 'double', n_rounded, 0) AS n_altered",
    )


def coalesce_text(column: str, fill_value: str = MISSING_LEVEL) -> str:
    return f"coalesce({column}, {literal(fill_value)})"


def fill_null_text(
    df: DataFrame, fill_value: str = MISSING_LEVEL, label_col: str = LABEL
) -> DataFrame:
    """Replace nulls with ``fill_value`` in every string column except the label."""
    columns = (name for name in text_columns(df) if name != label_col)
    return with_expressions(
        df, {name: coalesce_text(quoted(name), fill_value) for name in columns}
    )


def _round_to_type(value: float, data_type: str) -> float:
    """Round ``value`` to the nearest number representable in ``data_type``."""
    if data_type == "float":
        return float(np.float32(value))
    return float(round(value)) if data_type.endswith("int") else value


@dataclass(frozen=True)
class MedianImputer:
    """Replaces null, NaN and infinite values with the column median computed at fit time."""

    fills: dict[str, float | None]

    @classmethod
    def fit(
        cls,
        table: Table,
        columns: Sequence[str] | None = None,
        if_empty: float | None = 0.0,
    ) -> MedianImputer:
        """Fit on ``columns``, or all numeric columns by default. Columns with no finite values use ``if_empty``."""
        dtypes = column_types(table)
        medians = exact_medians(
            table, numeric_columns(table) if columns is None else columns
        )
        fill_values = {
            name: _round_to_type(median.value, dtypes[name])
            for name, median in medians.items()
            if median.n_values
        }
        return cls(dict.fromkeys(medians, if_empty) | fill_values)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the fitted columns present in ``df``, preserving their types."""
        imputed_exprs = {
            name: finite_or_default(
                quoted(name), f"CAST({literal(self.fills[name])} AS {dtype})"
            )
            for name, dtype in df.dtypes
            if name in self.fills
        }
        return with_expressions(df, imputed_exprs)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_model_table(spark, model_dir, "model_median", self.fills.items())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> MedianImputer:
        table = load_model_table(spark, model_dir, "model_median").to_pydict()
        return cls(dict(zip(table["column_name"], table["fill_value"])))


def clean(
    df: DataFrame, label_col: str = LABEL, missing_level: str = MISSING_LEVEL
) -> tuple[DataFrame, MedianImputer]:
    """Downcast ``df`` and impute missing values with its column medians. Return the result and the fitted imputer.

    Null strings become ``missing_level``. ``label_col`` is never imputed, and columns with no finite values stay null.
    """
    float32_df = downcast_floats(df)
    downcast_df, imputer = run_concurrently(
        df.sparkSession,
        lambda: downcast_integers(float32_df),
        lambda: MedianImputer.fit(float32_df.drop(label_col), if_empty=None),
    )
    return (
        fill_null_text(imputer.transform(downcast_df), missing_level, label_col),
        imputer,
    )
