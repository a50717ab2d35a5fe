"""Exact ranking metrics, computed for any number of scores in the same passes over the data.

``scores`` maps a detector name to a SQL expression over ``df``, whose label must be 0 or 1. Higher scores rank
first, and ties at a cutoff are broken by the tiebreak column in ascending order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numbers import top_k_size
from cardsieve.functions.scores import WEIGHT_COLUMNS, Weights
from cardsieve.functions.sqltext import array_of, literal, literal_array
from cardsieve.operators.quantiles import medians_from_counts
from cardsieve.operators.ranking import Ranking, covers
from cardsieve.operators.reshape import (
    Table,
    column_name,
    reindex_by_columns,
    melt_nullable_values,
)
from cardsieve.session import run_concurrently
from cardsieve.sources.schemas import ID, LABEL
from cardsieve.sources.workspace import materialize

# The fraction of payments that can be reviewed manually, and the top-k fractions shown in reports.
REVIEW_SHARE = 0.01
REPORT_TOP_SHARES = (0.01, 0.05, 0.1)

AVERAGE_PRECISION_SQL = (
    "coalesce(try_divide(sum(hits * (cum_hits / cum_n)), max(total_hits)), 0D)"
)

# The first and last curve points whose cutoff falls within a ranking entry.
_FIRST_POINT_SQL = (
    "if(cum_n = n, 1, ((cum_n - n + 1) * 1000 + total_n - 1) div total_n)"
)
_LAST_POINT_SQL = "least(1000, ((cum_n + 1) * 1000 - 1) div total_n)"
_HAS_POINTS_SQL = f"{_FIRST_POINT_SQL} <= {_LAST_POINT_SQL}"


def unpivot_scores(
    df: DataFrame, scores: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and score, with the ``keep`` columns, ``column_no`` and ``value``."""
    return df.selectExpr(
        *keep, f"posexplode({array_of(scores.values())}) AS (column_no, value)"
    )


def _build_ranking(
    df: DataFrame,
    scores: Mapping[str, str],
    by: Sequence[str] = (),
    tiebreak_col: str | None = None,
) -> Ranking:
    unpivoted_df = unpivot_scores(
        df, scores, [*by, LABEL, *filter(None, [tiebreak_col])]
    )
    return Ranking(
        unpivoted_df, "value", tiebreak_col, [*by, "column_no"], {"hits": LABEL}
    )


def _precision_at_cutoffs(
    cutoffs_df: DataFrame, scores: Mapping[str, str], by: Sequence[str], cutoff_col: str
) -> DataFrame:
    """Compute precision@k from ranking entries that each contain the row at rank ``k``."""
    return cutoffs_df.selectExpr(
        *by,
        column_name(list(scores), "detector"),
        cutoff_col,
        "total_n AS n_rows",
        "total_hits AS n_frauds",
        "k",
        "cum_hits - hits + least(hits, k - (cum_n - n)) AS hits",
    ).withColumn("precision_at_k", F.expr("hits / k"))


def precision_at(
    df: DataFrame,
    scores: Mapping[str, str],
    fractions: Sequence[float] = (REVIEW_SHARE,),
    by: Sequence[str] = (),
    tiebreak_col: str = ID,
) -> DataFrame:
    """Compute precision@k with ``k = max(1, floor(n * fraction))``, per group, ``detector`` and ``top_share``.

    Also returns ``n_rows``, ``n_frauds``, ``k`` and ``hits``. Only the rows near a cutoff are shuffled.
    """
    k_exprs = {fraction: top_k_size("total_n", fraction) for fraction in fractions}
    cutoffs_expr = array_of(
        f"struct({literal(float(fraction))} AS top_share, {k} AS k)"
        for fraction, k in k_exprs.items()
    )
    cutoff_filter = " OR ".join(map(covers, k_exprs.values()))
    entries_df = _build_ranking(df, scores, by, tiebreak_col).entries(
        cutoff_filter, n_cuts=len(fractions) * len(scores)
    )
    return _precision_at_cutoffs(
        entries_df.selectExpr("*", f"inline({cutoffs_expr})").filter(covers("k")),
        scores,
        by,
        "top_share",
    )


def explode_curve_points(entries_df: DataFrame) -> DataFrame:
    """Explode to one row per ``per_mille`` from 1 to 1000, with its ``k`` and the entry that contains rank ``k``."""
    points_expr = f"explode(sequence(int({_FIRST_POINT_SQL}), int({_LAST_POINT_SQL}))) AS per_mille"
    k_expr = "greatest(1L, total_n * per_mille div 1000) AS k"
    return (
        entries_df.filter(_HAS_POINTS_SQL)
        .selectExpr("*", points_expr)
        .selectExpr("*", k_expr)
    )


def precision_curve(
    df: DataFrame,
    scores: Mapping[str, str],
    by: Sequence[str] = (),
    tiebreak_col: str = ID,
) -> DataFrame:
    """Compute precision@k as in ``precision_at``, for every ``per_mille`` from 1 to 1000."""
    entries_df = _build_ranking(df, scores, by, tiebreak_col).entries(
        _HAS_POINTS_SQL, n_cuts=1000 * len(scores)
    )
    return _precision_at_cutoffs(
        explode_curve_points(entries_df), scores, by, "per_mille"
    )


def with_lift(precision_df: DataFrame) -> DataFrame:
    """Round the precision to 6 decimals, and add ``fraud_rate`` and ``lift``. Lift is null if there are no frauds."""
    rate_cols = {
        "precision_at_k": F.round("precision_at_k", 6),
        "fraud_rate": F.expr("n_frauds / n_rows"),
    }
    return precision_df.withColumns(rate_cols).withColumn(
        "lift", F.try_divide("precision_at_k", "fraud_rate")
    )


def precision_at_report_shares(df: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    """Compute rounded precision and lift at each ``top_pct`` shown in reports."""
    precision_df = with_lift(precision_at(df, scores, REPORT_TOP_SHARES))
    return precision_df.withColumn("top_pct", F.expr("int(round(top_share * 100))"))


def build_top_share_filters(
    df: DataFrame, scores: Mapping[str, str], fraction: float = REVIEW_SHARE
) -> dict[str, str]:
    """Build a SQL predicate per score that selects the top ``fraction`` of rows. Requires unique ids but no label."""
    ranking = Ranking(unpivot_scores(df, scores, [ID]), "value", ID, ["column_no"])
    cutoffs = {
        column_idx: cutoff
        for (column_idx,), cutoff in ranking.edges(
            top_k_size("total_n", fraction)
        ).items()
    }
    return {
        name: cutoffs[column_idx].admits(score_expr, ID) if cutoffs else "false"
        for column_idx, (name, score_expr) in enumerate(scores.items())
    }


def precision_recall_curve(df: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    """Compute precision and recall at each distinct score, alerting on rows that score at least ``threshold``."""
    entries_df = _build_ranking(df, scores).entries()
    return entries_df.selectExpr(
        column_name(list(scores), "detector"),
        "value AS threshold",
        "cum_n AS n_alerts",
        "cum_hits AS hits",
        "cum_hits / cum_n AS alert_precision",
        "try_divide(cum_hits, total_hits) AS recall",
    )


def aggregate_average_precision(
    entries_df: DataFrame, detectors: Sequence[str]
) -> DataFrame:
    """Aggregate a full set of ranking entries into ``n_rows``, ``n_frauds`` and ``average_precision`` per detector."""
    summary_df = entries_df.groupBy("column_no").agg(
        F.expr("max(total_n) AS n_rows"),
        F.expr("max(total_hits) AS n_frauds"),
        F.expr(f"{AVERAGE_PRECISION_SQL} AS average_precision"),
    )
    return reindex_by_columns(summary_df, detectors, "detector").fillna(0)


def average_precision(df: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    """Compute the area under each precision-recall curve as the mean precision at each fraud row's score.

    Tied rows share one threshold. Unlike Spark ML's ``areaUnderPR``, there is no interpolation or binning.
    """
    return aggregate_average_precision(
        _build_ranking(df, scores).entries(), list(scores)
    )


def column_average_precisions(table: Table, columns: Sequence[str]) -> DataFrame:
    """Compute the average precision of each median-imputed column, as is (``ap_high``) and negated (``ap_low``).

    The table is scanned once. Medians are derived from its value counts, and one ranking serves both sort directions.
    """
    values_df = melt_nullable_values(table, columns, keep=[LABEL])
    counts_df = materialize(
        values_df.groupBy("column_no", "value").agg(
            F.count("*").alias("count"), F.sum(LABEL).alias("frauds")
        )
    )
    medians = medians_from_counts(counts_df.filter("value IS NOT NULL"))
    fill_values = literal_array(
        medians[idx].value if idx in medians else 0.0 for idx in range(len(columns))
    )
    imputed_df = counts_df.withColumn(
        "value", F.expr(f"coalesce(value, {fill_values}[column_no])")
    )
    entries_df = Ranking(
        imputed_df, "value", by=["column_no"], sums={"n": "count", "hits": "frauds"}
    ).entries()
    ascending_precision = "(total_hits - cum_hits + hits) / (total_n - cum_n + n)"
    summary_df = entries_df.groupBy("column_no").agg(
        F.expr(f"{AVERAGE_PRECISION_SQL} AS ap_high"),
        F.expr(
            f"try_divide(sum(hits * ({ascending_precision})), max(total_hits)) AS ap_low"
        ),
    )
    return reindex_by_columns(summary_df, columns).fillna(0)


def compute_run_metrics(df: DataFrame, weights: Weights) -> dict[str, float | None]:
    """Return the metrics logged per run: average precision and precision at 1% for all four scores, and the weights."""
    scores = weights.all_scores()
    pr_aucs, precisions = run_concurrently(
        df.sparkSession,
        lambda: dict(
            average_precision(df, scores)
            .select("detector", "average_precision")
            .collect()
        ),
        lambda: dict(
            precision_at(df, scores).select("detector", "precision_at_k").collect()
        ),
    )
    return {
        **{f"{detector}_pr_auc": pr_aucs[detector] for detector in scores},
        **{f"{detector}_prec_at_1pct": precisions.get(detector) for detector in scores},
        **dict(zip(WEIGHT_COLUMNS, weights)),
    }
