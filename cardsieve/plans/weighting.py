"""Tune and validate the ensemble weights on the labelled rows of ``scored_transaction``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.evaluation.metrics import precision_at, compute_run_metrics, with_lift
from cardsieve.evaluation.weight_search import best_of, choose_weights, grid_precisions
from cardsieve.functions.scores import SCORE_COLUMNS, WEIGHT_COLUMNS, Weights
from cardsieve.functions.sqltext import map_values
from cardsieve.operators.cleaning import fill_null_text
from cardsieve.operators.splitting import HELD_OUT, hold_out_latest
from cardsieve.session import run_concurrently
from cardsieve.sources.model_store import get_model_dir, save_weights
from cardsieve.sources.run_log import record_run
from cardsieve.sources.schemas import ID, LABEL, TIME_OFFSET
from cardsieve.sources.scored import read_labelled_scores
from cardsieve.sources.workspace import new_scratch_path, materialize

WEIGHT_SCENARIOS = {
    "default": Weights(),
    "equal": Weights(1.0, 1.0, 1.0),
    "no_gmm": Weights(1.0, 0.5, 0.0),
    "mostly_ae": Weights(0.2, 0.8, 0.05),
    "zero": Weights(0.0, 0.0, 0.0),
}

_METRIC_COLUMNS = ("k", "hits", "precision_at_k")


def weight_grid_precisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision at 1% for all 231 weight combinations (step 0.05) to show its sensitivity to the weights."""
    grid_df = grid_precisions(read_labelled_scores(spark, data_dir))
    return grid_df.select("iso_step", "ae_step", *WEIGHT_COLUMNS, *_METRIC_COLUMNS)


def best_ensemble_weights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grid-search the weights (step 0.05) for the best precision at 1% and save them to the model in ``work_dir``."""
    best_df = best_of(grid_precisions(read_labelled_scores(spark, data_dir)))
    if weights := best_df.select(*WEIGHT_COLUMNS).first():
        save_weights(
            spark,
            get_model_dir(work_dir or new_scratch_path(spark, "weights")),
            Weights(*weights),
        )
    return best_df.select(*WEIGHT_COLUMNS, *_METRIC_COLUMNS)


def best_weights_fine_grid(
    spark: SparkSession, data_dir: str, step: float = 0.01
) -> DataFrame:
    """Return the best weights on a fine grid (5,151 combinations at step 0.01) and the number tied for best."""
    best_df = best_of(grid_precisions(read_labelled_scores(spark, data_dir), step))
    return best_df.select(*WEIGHT_COLUMNS, *_METRIC_COLUMNS, "n_best")


def best_weights_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best weights for each product line."""
    grid_df = grid_precisions(
        fill_null_text(read_labelled_scores(spark, data_dir)), by=["product_cd"]
    )
    return best_of(grid_df, ["product_cd"]).select(
        "product_cd", *WEIGHT_COLUMNS, "n_rows", *_METRIC_COLUMNS
    )


def weight_scenarios(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[str, Weights] = WEIGHT_SCENARIOS,
) -> DataFrame:
    """Compute precision and lift at 1% for predefined weight scenarios, each normalised to sum to 1."""
    normalised = {name: weights.normalised() for name, weights in scenarios.items()}
    score_exprs = {name: weights.score() for name, weights in normalised.items()}
    weight_exprs = (
        f"{map_values('detector', dict(zip(normalised, values)), None)} AS {column}"
        for column, values in zip(WEIGHT_COLUMNS, zip(*normalised.values()))
    )
    precision_df = with_lift(
        precision_at(read_labelled_scores(spark, data_dir), score_exprs)
    )
    return precision_df.selectExpr(
        "detector AS scenario", *weight_exprs, *_METRIC_COLUMNS, "lift"
    )


def holdout_weight_validation(
    spark: SparkSession, data_dir: str, holdout_share: float = 0.2
) -> DataFrame:
    """Tune the weights on earlier transactions, hold out the latest ones, and report precision on both subsets."""
    transactions_df = (
        read_labelled_scores(spark, data_dir)
        .select(ID, LABEL, TIME_OFFSET, *SCORE_COLUMNS)
        .distinct()
    )
    split_df = hold_out_latest(materialize(transactions_df), holdout_share)
    weights = choose_weights(split_df.filter(~F.col(HELD_OUT))) or Weights()
    subsets_df = split_df.withColumn(
        "subset", F.expr(f"if({HELD_OUT}, 'holdout', 'tune')")
    )
    precision_df = precision_at(
        subsets_df, {"ensemble": weights.score()}, by=["subset"]
    )
    return precision_df.selectExpr(
        "subset", *weights.columns(), "n_rows", *_METRIC_COLUMNS
    )


def run_metrics_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tune and save the weights, and append the run's metrics to the ``run_metrics`` table."""
    work_dir = work_dir or new_scratch_path(spark, "runs")
    labelled_df = read_labelled_scores(spark, data_dir)
    weights = choose_weights(labelled_df) or Weights()
    metrics_df, _ = run_concurrently(
        spark,
        lambda: record_run(spark, work_dir, compute_run_metrics(labelled_df, weights)),
        lambda: save_weights(spark, get_model_dir(work_dir), weights),
    )
    return metrics_df
