"""Approximate ranking metrics with bounded error, computed without sorting or shuffling the payment rows.

All rows are counted exactly, in buckets whose edges are approximate quantiles of the fraud rows' scores. Each bucket
therefore contains either a single distinct score or less than 1/5000 of the frauds, regardless of class imbalance.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.evaluation.metrics import (
    explode_curve_points,
    unpivot_scores,
    aggregate_average_precision,
)
from cardsieve.operators.ranking import bucketize, with_running_totals
from cardsieve.operators.reshape import column_name
from cardsieve.sources.schemas import LABEL

_N_QUANTILES = 8_192
_SKETCH_ACCURACY = 50_000

# A single task merges each score's quantile sketches, so cap the sample size. This many fraud rows keep every
# bucket's fraction accurate to within a few percent.
_MAX_SKETCH_ROWS = 8_000_000


def _compute_bucket_edges(df: DataFrame, scores: Mapping[str, str]) -> list[np.ndarray]:
    """Return each score's quantiles over fraud rows, plus the next float above each so ties get their own bucket."""
    probabilities = ",".join(
        str(step / _N_QUANTILES) for step in range(_N_QUANTILES + 1)
    )
    quantiles_expr = f"percentile_approx(value, CAST(split('{probabilities}', ',') AS array<double>), {_SKETCH_ACCURACY})"
    fraud_df = df.filter(f"{LABEL} = 1")
    sample_df = unpivot_scores(
        fraud_df.sample(
            _MAX_SKETCH_ROWS / max(_MAX_SKETCH_ROWS, fraud_df.count()), seed=0
        ),
        scores,
        keep=[],
    )
    edges_by_column = dict(
        sample_df.groupBy("column_no")
        .agg(F.expr(f"array_distinct({quantiles_expr}) AS edges"))
        .collect()
    )
    edges = (edges_by_column.get(column_idx, []) for column_idx in range(len(scores)))
    return [np.union1d(values, np.nextafter(values, np.inf)) for values in edges]


def _aggregate_buckets(df: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    """Return per-score bucket counts with exact running totals, in the format of ``Ranking.entries``."""
    bucket_cols = [f"bucket_{column_idx}" for column_idx in range(len(scores))]
    for bucket_col, score_expr, edges in zip(
        bucket_cols, scores.values(), _compute_bucket_edges(df, scores)
    ):
        df = bucketize(df, score_expr, edges, bucket_col)
    counts_df = (
        df.select(
            LABEL,
            F.posexplode_outer(F.array(*bucket_cols)).alias("column_no", "bucket_no"),
        )
        .groupBy("column_no", "bucket_no")
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("hits"))
    )
    return with_running_totals(
        counts_df, ["column_no"], "bucket_no DESC", ["n", "hits"]
    )


def approx_average_precision(df: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    """Estimate average precision to within 0.005. ``n_rows`` and ``n_frauds`` are exact."""
    return aggregate_average_precision(_aggregate_buckets(df, scores), list(scores))


def approx_precision_curve(df: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    """Estimate precision at every ``per_mille``, assuming frauds are uniformly distributed in the cutoff bucket."""
    return explode_curve_points(_aggregate_buckets(df, scores)).selectExpr(
        column_name(list(scores), "detector"),
        "per_mille",
        "k",
        "least(1D, (cum_hits - hits * ((cum_n - k) / n)) / k) AS precision_at_k",
    )
