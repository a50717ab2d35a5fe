"""Scaling and PCA for arbitrary numeric columns. No ID, time or label column is required."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve.features.preprocessor import (
    FEATURE_VECTOR_COLUMN,
    FeatureEncoder,
    Preprocessor,
)
from cardsieve.features.scaling import compute_moments
from cardsieve.sources.schemas import require_columns


def fit_reducers(
    df: DataFrame,
    columns: Sequence[str],
    n_components: int,
    scalings: Sequence[str] = ("standard",),
) -> dict[str, Preprocessor]:
    """Fit median imputation, a scaler and PCA on ``columns`` for each scaling method, sharing the same data passes."""
    encoder = FeatureEncoder.of_numbers(
        require_columns(df, columns, "the table"), columns
    )
    moments = compute_moments(encoder.transform(df), FEATURE_VECTOR_COLUMN)
    return {
        scaling: Preprocessor.from_moments(encoder, moments, n_components, scaling)
        for scaling in scalings
    }


def apply_reducer(df: DataFrame, reducer: Preprocessor) -> DataFrame:
    """Add each row's principal ``components``, their ``squared_norm`` and the reconstruction ``residual``."""
    projection = reducer.projection()
    output_columns = {
        name: projection[name] for name in ("components", "squared_norm", "residual")
    }
    return reducer.transform(df).withColumns(output_columns).drop(FEATURE_VECTOR_COLUMN)
