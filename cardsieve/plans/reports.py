"""Reports on ``scored_transaction``: precision, lift, rankings and the review queue.

Precision metrics exclude rows that lack a known label or three finite scores. Duplicate rows from redelivery are
counted separately, except in transaction-level reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.config import ForestConfig
from cardsieve.evaluation import estimates, metrics
from cardsieve.functions.calendar import payment_date
from cardsieve.functions.numbers import to_exact_fraction, finite_or_default, top_k_size
from cardsieve.functions.scores import (
    DETECTOR_SCORES,
    ENSEMBLE_SCORE,
    HAS_SCORES,
    SCORE_COLUMNS,
    Weights,
)
from cardsieve.functions.sqltext import array_of, literal_array
from cardsieve.operators.quantiles import percentile
from cardsieve.operators.ranking import Ranking, explode_ranked_entries
from cardsieve.operators.reshape import melt_finite_values, reindex_by_columns
from cardsieve.operators.sketches import approx_quantiles
from cardsieve.sources.model_store import load_weights
from cardsieve.sources.schemas import ID, LABEL
from cardsieve.sources.scored import (
    rename_scores_by_detector,
    read_labelled_scores,
    read_scores,
)
from cardsieve.sources.tables import write_table
from cardsieve.sources.workspace import materialize


def _load_score_expressions(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return load_weights(spark, data_dir).all_scores()


def _read_review_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one row per fully scored transaction, labelled or not, with its ensemble score."""
    score_expr = f"{load_weights(spark, data_dir).score()} AS {ENSEMBLE_SCORE}"
    scored_df = (
        read_scores(spark, data_dir)
        .filter(HAS_SCORES)
        .selectExpr(ID, LABEL, "card1", "transaction_amt", score_expr)
    )
    return materialize(scored_df.distinct())


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's ensemble score from saved or default weights; null if any score is missing."""
    score_expr = f"if({HAS_SCORES}, {load_weights(spark, data_dir).score()}, NULL) AS {ENSEMBLE_SCORE}"
    return read_scores(spark, data_dir).selectExpr(ID, score_expr).dropDuplicates([ID])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the precision-recall curve for each detector and the ensemble."""
    return metrics.average_precision(
        read_labelled_scores(spark, data_dir), _load_score_expressions(spark, data_dir)
    )


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average precision of each detector and the ensemble to within 0.005, without sorting."""
    return estimates.approx_average_precision(
        read_labelled_scores(spark, data_dir), _load_score_expressions(spark, data_dir)
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every possible alert threshold for each detector."""
    return metrics.precision_recall_curve(
        read_labelled_scores(spark, data_dir), DETECTOR_SCORES
    )


def precision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@k for each detector and the ensemble at cutoffs from 0.1% to 100%."""
    curve_df = metrics.precision_curve(
        read_labelled_scores(spark, data_dir), _load_score_expressions(spark, data_dir)
    )
    return curve_df.drop("n_rows", "n_frauds")


def approx_precision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four precision curves without sorting. Hit count error is below 1/5000 of the total fraud count."""
    return estimates.approx_precision_curve(
        read_labelled_scores(spark, data_dir), _load_score_expressions(spark, data_dir)
    )


def precision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision at 1%, 5% and 10%, with one column per detector and one for the ensemble."""
    score_exprs = _load_score_expressions(spark, data_dir)
    precision_df = metrics.precision_at_report_shares(
        read_labelled_scores(spark, data_dir), score_exprs
    )
    pivot_cols = (
        F.expr(
            f"max(precision_at_k) FILTER (WHERE detector = '{name}') AS {name}_precision"
        )
        for name in score_exprs
    )
    return precision_df.groupBy("top_pct", "k").agg(*pivot_cols)


def lift_over_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of the ensemble's top 1% over random selection."""
    score_exprs = {"ensemble": load_weights(spark, data_dir).score()}
    lift_df = metrics.with_lift(
        metrics.precision_at(read_labelled_scores(spark, data_dir), score_exprs)
    )
    return lift_df.select("n_rows", "k", "hits", "precision_at_k", "fraud_rate", "lift")


def daily_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision in the top 1% of each payment date for each detector and the ensemble."""
    labelled_df = read_labelled_scores(spark, data_dir).withColumn(
        "payment_date", F.expr(payment_date())
    )
    return metrics.precision_at(
        labelled_df, _load_score_expressions(spark, data_dir), by=["payment_date"]
    ).drop("top_share")


def score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all labelled rows by ensemble score, with the cumulative fraud count at each rank."""
    score_col = F.expr(load_weights(spark, data_dir).score())
    labelled_df = read_labelled_scores(spark, data_dir).withColumn(
        ENSEMBLE_SCORE, score_col
    )
    ranked_df = explode_ranked_entries(
        Ranking(
            labelled_df, ENSEMBLE_SCORE, ID, sums={"frauds": LABEL}, carry=[LABEL]
        ).entries()
    )
    hits_expr = f"cum_frauds - {LABEL} * (cum_n - rank_no)"
    return ranked_df.selectExpr(
        "rank_no",
        ID,
        LABEL,
        ENSEMBLE_SCORE,
        f"{hits_expr} AS hits",
        f"({hits_expr}) / rank_no AS running_precision",
    )


def review_queue(
    spark: SparkSession, data_dir: str, share: float = metrics.REVIEW_SHARE
) -> DataFrame:
    """Return the top ``share`` of transactions, labelled or not, ranked by ensemble score for manual review."""
    ranking = Ranking(
        _read_review_candidates(spark, data_dir),
        ENSEMBLE_SCORE,
        ID,
        carry=["card1", "transaction_amt"],
    )
    queue_df = ranking.entries(f"cum_n - n < {top_k_size('total_n', share)}")
    return queue_df.selectExpr(
        "cum_n AS rank_no", ID, "card1", "transaction_amt", ENSEMBLE_SCORE
    )


def card_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each card's transaction count, alerts (the ensemble's top 1%) and highest-scoring transaction."""
    candidates_df = _read_review_candidates(spark, data_dir)
    is_alert = metrics.build_top_share_filters(
        candidates_df, {"ensemble": ENSEMBLE_SCORE}
    )["ensemble"]
    top_transaction_expr = (
        f"max(struct({ENSEMBLE_SCORE} AS score, ~{ID} AS reversed_id))"
    )
    return candidates_df.groupBy("card1").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({is_alert}) AS n_alerts"),
        F.expr(f"count_if({is_alert} AND {LABEL} = 1) AS n_alert_frauds"),
        F.expr(
            f"sum(if({is_alert}, {finite_or_default('transaction_amt', '0')}, 0)) AS alert_amount"
        ),
        F.expr(f"~{top_transaction_expr}.reversed_id AS top_transaction_id"),
        F.expr(f"{top_transaction_expr}.score AS top_score"),
    )


def fraud_amount_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud amount captured by each detector's top 1% of deduplicated labelled transactions."""
    score_exprs = _load_score_expressions(spark, data_dir)
    labelled_df = materialize(
        read_labelled_scores(spark, data_dir)
        .select(ID, LABEL, "transaction_amt", *SCORE_COLUMNS)
        .distinct()
    )
    alert_filters = metrics.build_top_share_filters(labelled_df, score_exprs)
    frauds_df = labelled_df.filter(f"{LABEL} = 1").selectExpr(
        f"{finite_or_default('transaction_amt', '0')} AS amount",
        f"posexplode({array_of(alert_filters.values())}) AS (column_no, is_caught)",
    )
    totals_df = frauds_df.groupBy("column_no").agg(
        F.expr("count(*) AS n_frauds"),
        F.expr("count_if(is_caught) AS n_caught"),
        F.expr("sum(amount) AS fraud_amount"),
        F.expr("sum(if(is_caught, amount, 0)) AS caught_amount"),
    )
    detector_totals_df = reindex_by_columns(
        totals_df, list(alert_filters), "detector"
    ).fillna(0)
    return detector_totals_df.withColumn(
        "caught_share", F.try_divide("caught_amount", "fraud_amount")
    )


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and frauds by the combination of detectors that rank them in their top 1%."""
    labelled_df = materialize(
        read_labelled_scores(spark, data_dir)
        .select(ID, LABEL, *SCORE_COLUMNS)
        .distinct()
    )
    flag_cols = [
        F.expr(f"{is_top} AS in_{name}")
        for name, is_top in metrics.build_top_share_filters(
            labelled_df, DETECTOR_SCORES
        ).items()
    ]
    return labelled_df.groupBy(*flag_cols).agg(
        F.count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_frauds"),
        F.avg(LABEL).alias("fraud_rate"),
    )


def contamination_thresholds(
    spark: SparkSession,
    data_dir: str,
    contamination: float = ForestConfig.contamination,
) -> DataFrame:
    """Compute each detector's threshold as the exact ``1 - contamination`` quantile of its finite scores."""
    scores_df = melt_finite_values(read_scores(spark, data_dir), SCORE_COLUMNS)
    thresholds_df = percentile(
        scores_df, 1 - to_exact_fraction(contamination), ["column_no"]
    )
    return reindex_by_columns(thresholds_df, list(DETECTOR_SCORES), "detector").fillna(
        0, ["n_values", "n_above"]
    )


def approx_score_thresholds(
    spark: SparkSession, data_dir: str, top_percents: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Estimate each detector's alert thresholds for ``top_percents`` in a single pass, within 0.1% rank error."""
    probabilities = [(100 - percent) / 100 for percent in top_percents]
    quantiles_df = approx_quantiles(
        rename_scores_by_detector(read_scores(spark, data_dir)),
        list(DETECTOR_SCORES),
        probabilities,
        "detector",
    )
    cutoffs_df = quantiles_df.selectExpr(
        "*", f"posexplode({literal_array(top_percents)}) AS (place, top_pct)"
    )
    return cutoffs_df.selectExpr(
        "detector", "top_pct", "n_values", "quantiles[place] AS threshold"
    )


def write_dashboard(
    labelled_df: DataFrame,
    weights: Weights,
    out_dir: str,
    by: Sequence[str] = (),
    tiebreak: str = ID,
) -> DataFrame:
    """Write ``precision_curves`` and ``precision_table`` from materialized labelled scores, and return the table.

    The table's cutoffs are a subset of the curve points, so the rows are ranked only once.
    """
    curves_df = metrics.precision_curve(labelled_df, weights.all_scores(), by, tiebreak)
    saved_curves_df = write_table(curves_df, out_dir, "precision_curves")
    cutoffs_df = saved_curves_df.filter(
        F.col("per_mille").isin(
            [round(1000 * share) for share in metrics.REPORT_TOP_SHARES]
        )
    )
    table_df = metrics.with_lift(cutoffs_df).selectExpr(
        *by,
        "detector",
        "int(per_mille div 10) AS top_pct",
        "k",
        "hits",
        "precision_at_k",
        "fraud_rate",
        "lift",
    )
    return write_table(table_df, out_dir, "precision_table")
