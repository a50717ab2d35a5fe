"""Preprocessing pipeline that turns joined rows into the detectors' input vectors.

Features are native Spark expressions; only the downstream matrix operations run in Python. Neither step needs a
shuffle at transform time, so the same code serves batch and streaming. The id and the label are never features.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cardsieve.features.encoders import RareLevelGrouper
from cardsieve.features.levels import RARE_SHARE, fill_null_levels
from cardsieve.features.scaling import Moments, compute_moments, compute_principal_axes
from cardsieve.functions.calendar import TIME_FEATURES, time_expressions
from cardsieve.functions.numbers import finite_or_default
from cardsieve.functions.sqltext import array_of, literal, quoted
from cardsieve.functions.vectors import apply_in_tiles, matrix_udf, to_matrix
from cardsieve.operators.cleaning import MISSING_LEVEL, MedianImputer
from cardsieve.operators.reshape import Table, column_groups
from cardsieve.session import run_concurrently
from cardsieve.sources.model_store import load_model_table, save_model_table
from cardsieve.sources.schemas import TIME_OFFSET, require_columns

FEATURE_VECTOR_COLUMN = "feature_vector"


@dataclass(frozen=True)
class FeatureEncoder:
    """Assembles the unscaled features in a fixed order: imputed numeric columns, time features and level frequencies.

    ``narrowed`` lists the columns that were float32 in training. They are also downcast at transform time, so a raw
    row gets the same features as its cleaned copy.
    """

    names: tuple[str, ...]
    fills: dict[str, float]
    narrowed: frozenset[str]
    levels: RareLevelGrouper

    @classmethod
    def fit(
        cls,
        table: Table,
        rare_share: float = RARE_SHARE,
        imputer: MedianImputer | None = None,
        missing_level: str = MISSING_LEVEL,
    ) -> FeatureEncoder:
        """Fit on all numeric and string columns of a table, and on its payment time if present.

        For cleaned data, pass the ``imputer`` used for cleaning to avoid recomputing the medians.
        """
        group_dfs = column_groups(table)
        fitted_imputer, grouper = run_concurrently(
            group_dfs[0].sparkSession,
            lambda: imputer or MedianImputer.fit(table),
            lambda: RareLevelGrouper.fit(
                fill_null_levels(table, missing_level), rare_share=rare_share
            ),
        )
        fill_values = {
            name: fill_value or 0.0 for name, fill_value in fitted_imputer.fills.items()
        }
        float32_cols = frozenset(
            name
            for group_df in group_dfs
            for name, dtype in group_df.dtypes
            if dtype == "float"
        )
        time_features = (
            [name for name in TIME_FEATURES if name not in fill_values]
            if TIME_OFFSET in fill_values
            else []
        )
        feature_names = (*fill_values, *time_features, *grouper.frequencies())
        return cls(
            feature_names,
            fill_values,
            float32_cols,
            replace(grouper, missing_level=missing_level),
        )

    @classmethod
    def of_numbers(cls, table: Table, columns: Sequence[str]) -> FeatureEncoder:
        """Fit on only the given numeric columns, preserving their order."""
        return cls(
            tuple(columns),
            MedianImputer.fit(table, columns).fills,
            frozenset(),
            RareLevelGrouper({}),
        )

    @property
    def needs_time(self) -> bool:
        return any(
            name in TIME_FEATURES and name not in self.fills for name in self.names
        )

    def without(self, excluded_features: Collection[str]) -> FeatureEncoder:
        """Return a copy of the encoder without the given features."""
        return replace(
            self,
            names=tuple(name for name in self.names if name not in excluded_features),
        )

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression for each feature, keyed by name."""
        feature_exprs = {**time_expressions(), **self.levels.frequencies()}
        for name, fill_value in self.fills.items():
            value_expr = (
                f"float({quoted(name)})" if name in self.narrowed else quoted(name)
            )
            feature_exprs[name] = finite_or_default(
                f"double({value_expr})", literal(fill_value)
            )
        return {name: feature_exprs[name] for name in self.names}

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``feature_vector``. Raises ``ValueError`` if ``df`` is missing a required input column."""
        time_cols = [TIME_OFFSET] if self.needs_time else []
        require_columns(df, [*time_cols, *self.fills, *self.levels.shares], "the input")
        return df.withColumn(
            FEATURE_VECTOR_COLUMN,
            F.expr(array_of(f"double({sql})" for sql in self.expressions().values())),
        )


class FeatureScaler(NamedTuple):
    """Applies standard scaling, min-max scaling and PCA projection to a feature matrix with one row per payment."""

    mean_value: np.ndarray
    std_value: np.ndarray
    z_min: np.ndarray
    z_max: np.ndarray
    loadings: np.ndarray

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean_value) / self.std_value

    def minmax(self, features: np.ndarray) -> np.ndarray:
        return (self.standardised(features) - self.z_min) / (self.z_max - self.z_min)

    def components(self, features: np.ndarray) -> np.ndarray:
        return apply_in_tiles(
            lambda tile: self.standardised(tile) @ self.loadings, features
        )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing for the detectors. Its column expressions read the vector that ``transform`` adds."""

    encoder: FeatureEncoder
    scaling: FeatureScaler

    @classmethod
    def fit(
        cls, df: DataFrame, encoder: FeatureEncoder, n_components: int
    ) -> Preprocessor:
        """Fit the scalers and PCA on the encoded features of ``df``, in a single pass."""
        return cls.from_moments(
            encoder,
            compute_moments(encoder.transform(df), FEATURE_VECTOR_COLUMN),
            n_components,
        )

    @classmethod
    def from_moments(
        cls,
        encoder: FeatureEncoder,
        moments: Moments,
        n_components: int,
        scaling: str = "standard",
    ) -> Preprocessor:
        """Build from precomputed moments. ``scaling`` selects the scaling before PCA: ``standard`` or ``minmax``."""
        scales = moments.units(scaling)
        z_min, z_max = (
            (bound - moments.mean) / scales for bound in (moments.low, moments.high)
        )
        z_max = np.where(z_max > z_min, z_max, z_min + 1)
        loadings = compute_principal_axes(moments, n_components, scaling).loadings
        return cls(encoder, FeatureScaler(moments.mean, scales, z_min, z_max, loadings))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.encoder.transform(df)

    def components(self, contains_null: bool = True) -> Column:
        """Return the principal components of the standardised features, the input to the isolation forest and GMM.

        Elements are never null. ``contains_null=False`` declares this in the array type, which speeds up writes.
        """
        return matrix_udf(
            self.scaling.components, ArrayType(DoubleType(), contains_null)
        )(FEATURE_VECTOR_COLUMN)

    def minmax_features(self, in_python: bool = True) -> Column:
        """Return the autoencoder's input: the features min-max scaled by their training range, without clipping.

        Use the Python UDF when the vectors feed a detector that also runs in Python. The native Spark expressions give
        bit-identical results without the Python round trip, as an array with non-nullable elements.
        """
        if in_python:
            return matrix_udf(self.scaling.minmax, "array<double>")(
                FEATURE_VECTOR_COLUMN
            )
        scaled_exprs = (
            f"(({FEATURE_VECTOR_COLUMN}[{idx}] - {literal(mean)}) / {literal(std)} - {literal(z_min)}) / {literal(z_max - z_min)}"
            for idx, (mean, std, z_min, z_max, _) in enumerate(zip(*self.scaling))
        )
        return F.expr(
            array_of(f"coalesce({expr}, double('nan'))" for expr in scaled_exprs)
        )

    def projection(self) -> Column:
        """Return a struct of ``components``, their ``squared_norm`` and ``residual`` (squared reconstruction error)."""
        scaler = self.scaling

        def projection(features):
            standardised = scaler.standardised(features)
            components = scaler.components(features)
            squared_norm = np.square(components).sum(axis=1)
            residual = np.square(standardised).sum(axis=1) - squared_norm
            return {
                "components": components,
                "squared_norm": squared_norm,
                "residual": residual,
            }

        return matrix_udf(
            projection, "components array<double>, squared_norm double, residual double"
        )(FEATURE_VECTOR_COLUMN)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        encoder = self.encoder
        float32_flags = {name: name in encoder.narrowed for name in encoder.fills}
        feature_rows = [
            (
                feature_idx,
                name,
                encoder.fills.get(name, 0.0),
                *scaler_params,
                float32_flags.get(name),
            )
            for feature_idx, (name, *scaler_params) in enumerate(
                zip(encoder.names, *self.scaling)
            )
        ]
        run_concurrently(
            spark,
            lambda: save_model_table(spark, model_dir, "model_feature", feature_rows),
            lambda: encoder.levels.save(spark, model_dir),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Preprocessor:
        table, grouper = run_concurrently(
            spark,
            lambda: load_model_table(spark, model_dir, "model_feature"),
            lambda: RareLevelGrouper.load(spark, model_dir),
        )
        feature_names = tuple(table["feature_name"].to_pylist())
        # Only input columns have a non-null is_narrowed, so one named like a time feature is not treated as derived.
        float32_flags = dict(zip(feature_names, table["is_narrowed"].to_pylist()))
        derived_features = {
            name
            for name in (*TIME_FEATURES, *grouper.frequencies())
            if float32_flags.get(name) is None
        }
        fill_values = {
            name: value
            for name, value in zip(feature_names, table["fill_value"].to_pylist())
            if name not in derived_features
        }
        float32_cols = frozenset(
            name for name, is_float32 in float32_flags.items() if is_float32
        )
        scaler_params = (
            table[field].to_numpy() for field in FeatureScaler._fields[:-1]
        )
        return cls(
            FeatureEncoder(feature_names, fill_values, float32_cols, grouper),
            FeatureScaler(*scaler_params, to_matrix(table["loadings"])),
        )
