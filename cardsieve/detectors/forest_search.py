"""Grid search over isolation forest hyperparameters, evaluated by precision on labelled data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame

from cardsieve.config import ForestConfig
from cardsieve.detectors.forest import grow_forests
from cardsieve.detectors.trees import TILE_ROWS, ForestWalk
from cardsieve.evaluation.metrics import precision_at
from cardsieve.functions.sqltext import literal_array
from cardsieve.functions.vectors import apply_in_tiles, matrix_udf
from cardsieve.sources.schemas import ID, LABEL
from cardsieve.sources.workspace import materialize


def grid_search_forests(
    df: DataFrame,
    features_col: Column | str,
    tree_counts: Sequence[int],
    sample_sizes: Sequence[int],
    feature_fractions: Sequence[float],
) -> DataFrame:
    """Return ``k``, ``hits`` and ``precision_at_k`` at 1% per ``n_trees``, ``sample_size`` and ``feature_share``.

    A smaller forest is a prefix of a larger one, so only the largest are trained and all are scored in a single pass.
    """
    configs = [
        ForestConfig(max(tree_counts), size, fraction)
        for size, fraction in product(sample_sizes, feature_fractions)
    ]
    forests = grow_forests(df, features_col, configs)
    traversals = [ForestWalk(forest.trees) for forest in forests]

    def score_tile(tile):
        return np.vstack(
            [-traversal.path_sums(tile, tree_counts) for traversal in traversals]
        ).T

    def negated_path_sums(matrix):
        return apply_in_tiles(score_tile, matrix, TILE_ROWS)

    trials = [
        (count, config.sample_size, float(config.feature_share))
        for config in configs
        for count in tree_counts
    ]
    scored_df = materialize(
        df.select(
            ID,
            LABEL,
            matrix_udf(negated_path_sums, "array<double>")(features_col).alias(
                "scores"
            ),
        )
    )
    precision_df = precision_at(
        scored_df,
        {str(trial_idx): f"scores[{trial_idx}]" for trial_idx in range(len(trials))},
    )
    param_values = zip(("n_trees", "sample_size", "feature_share"), zip(*trials))
    param_exprs = (
        f"{literal_array(values)}[int(detector)] AS {param}"
        for param, values in param_values
    )
    return precision_df.selectExpr(*param_exprs, "k", "hits", "precision_at_k")
