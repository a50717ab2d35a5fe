"""Single-pass means, ranges and covariances, and the scalers and principal components derived from them.

Spark ML's scalers divide by the sample standard deviation and map a constant column to 0.5. These scalers use the
population standard deviation and map a constant column to exactly 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.sqltext import array_of, literal, quoted
from cardsieve.functions.vectors import to_matrix
from cardsieve.operators.folding import fold
from cardsieve.operators.reshape import (
    Table,
    column_groups,
    numeric_columns,
    with_expressions,
)
from cardsieve.session import run_concurrently
from cardsieve.sources.model_store import load_model_table, save_model_table

SCALINGS = ("standard", "minmax")


class Moments(NamedTuple):
    """Summary statistics of equal-length vectors. ``scatter`` is the sum of outer products of the centred vectors."""

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def std(self) -> np.ndarray:
        """The population standard deviation, with 0 replaced by 1 to avoid division by zero."""
        std_dev = np.sqrt(self.scatter.diagonal() / self.n_rows)
        return np.where(std_dev > 0, std_dev, 1.0)

    def units(self, scaling: str) -> np.ndarray:
        """Return each feature's non-zero divisor: standard deviation for ``standard``, range for ``minmax``."""
        if scaling not in SCALINGS:
            raise ValueError(
                f"the scaling is one of {', '.join(SCALINGS)}, not {scaling}"
            )
        return (
            self.std
            if scaling == "standard"
            else np.where(self.low < self.high, self.high - self.low, 1.0)
        )

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance matrix."""
        return self.scatter / max(1, self.n_rows - 1)


def compute_moments(df: DataFrame, vector_expr: str) -> Moments:
    """Compute the moments of a SQL expression of finite vectors. Constant features get an exact mean and 0 scatter."""
    moments = Moments(
        *fold(
            df.selectExpr(f"{vector_expr} AS vector"),
            lambda batches: map(_compute_batch_moments, batches),
            _merged,
        )
    )
    varies = moments.low < moments.high
    return moments._replace(
        mean=np.where(varies, moments.mean, moments.low),
        scatter=np.where(np.outer(varies, varies), moments.scatter, 0.0),
    )


def _compute_batch_moments(batch) -> Moments:
    matrix = to_matrix(batch["vector"])
    mean = matrix.mean(axis=0)
    centred = matrix - mean
    return Moments(
        len(matrix), mean, centred.T @ centred, matrix.min(axis=0), matrix.max(axis=0)
    )


def _merged(left: tuple, right: tuple) -> Moments:
    """Merge centred moments (Chan, Golub and LeVeque, 1979), which is numerically stable for large means."""
    left, right = Moments(*left), Moments(*right)
    right_weight = right.n_rows / (left.n_rows + right.n_rows)
    delta = right.mean - left.mean
    return Moments(
        left.n_rows + right.n_rows,
        left.mean + delta * right_weight,
        left.scatter
        + right.scatter
        + np.outer(delta, delta) * (left.n_rows * right_weight),
        np.minimum(left.low, right.low),
        np.maximum(left.high, right.high),
    )


class PrincipalAxes(NamedTuple):
    """The top principal axes of the scaled features, stored as the columns of ``loadings``."""

    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float


def compute_principal_axes(
    moments: Moments, n_components: int, scaling: str = "standard"
) -> PrincipalAxes:
    """Return up to ``n_components`` axes by descending variance, each signed so its largest loading is positive."""
    covariance = moments.covariance / np.outer(*[moments.units(scaling)] * 2)
    variances, axes = np.linalg.eigh(covariance)
    variances = variances[::-1][:n_components]
    axes = axes[:, ::-1][:, :n_components]
    signs = np.sign(
        np.take_along_axis(axes, abs(axes).argmax(axis=0, keepdims=True), axis=0)
    )
    return PrincipalAxes(
        np.ascontiguousarray(axes * signs), variances.clip(0), float(covariance.trace())
    )


class ColumnStats(NamedTuple):
    mean_value: float
    std_value: float
    min_value: float
    max_value: float


@dataclass(frozen=True)
class Scaler:
    """Scales columns by name using their fitted statistics. The columns must not contain missing values."""

    columns: dict[str, ColumnStats]

    @classmethod
    def fit(cls, table: Table) -> Scaler:
        """Fit a scaler on all numeric columns."""

        def fit_group(df: DataFrame) -> Scaler:
            names = numeric_columns(df)
            return cls.from_moments(
                names,
                compute_moments(
                    df, array_of(f"double({quoted(name)})" for name in names)
                ),
            )

        groups = [group for group in column_groups(table) if numeric_columns(group)]
        scalers = run_concurrently(
            groups[0].sparkSession, *(partial(fit_group, group) for group in groups)
        )
        return cls(
            {
                name: stats
                for scaler in scalers
                for name, stats in scaler.columns.items()
            }
        )

    @classmethod
    def from_moments(cls, names: Sequence[str], moments: Moments) -> Scaler:
        column_stats = np.column_stack(
            [moments.mean, moments.std, moments.low, moments.high]
        ).tolist()
        return cls(
            {name: ColumnStats(*stats) for name, stats in zip(names, column_stats)}
        )

    def standardise(self, df: DataFrame) -> DataFrame:
        """Scale each column to zero mean and unit standard deviation."""
        return _rescale(
            df, {name: (mean, std) for name, (mean, std, _, _) in self.columns.items()}
        )

    def to_unit_range(self, df: DataFrame) -> DataFrame:
        """Min-max scale each column to [0, 1]. Values outside the fitted range are not clipped."""
        return _rescale(
            df,
            {
                name: (low, high - low or 1.0)
                for name, (_, _, low, high) in self.columns.items()
            },
        )

    def save(self, spark: SparkSession, model_dir: str) -> DataFrame:
        """Write the statistics and return the stored table."""
        rows = [
            (feature_no, name, *stats)
            for feature_no, (name, stats) in enumerate(self.columns.items())
        ]
        return save_model_table(spark, model_dir, "model_scaler", rows)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scaler:
        rows = load_model_table(spark, model_dir, "model_scaler").to_pylist()
        return cls(
            {
                row["feature_name"]: ColumnStats(*map(row.get, ColumnStats._fields))
                for row in rows
            }
        )


def _rescale(
    df: DataFrame, offsets_and_scales: dict[str, tuple[float, float]]
) -> DataFrame:
    scaled_exprs = {
        name: f"(double({quoted(name)}) - {literal(offset)}) / {literal(scale)}"
        for name, (offset, scale) in offsets_and_scales.items()
    }
    return with_expressions(df, scaled_exprs)
