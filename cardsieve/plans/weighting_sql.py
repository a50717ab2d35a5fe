"""Brute-force DuckDB reference queries for the ensemble weight searches."""

from cardsieve.plans.common_sql import (
    AVERAGE_PRECISION_SQL,
    AT_ONE_PERCENT,
    UNNEST_ALL_SCORES,
    LABELLED_ROWS,
    LIFT,
    ROUNDED_PRECISION,
    WEIGHTED_SCORE,
    render_per_column,
    rank_sql,
    thresholds,
)

_METRIC_COLUMNS = "k, hits, hits / k AS precision_at_k"
_UNGROUPED_SCORES = f"(SELECT *, 'all' AS part FROM {LABELLED_ROWS})"


def _grid_search_sql(relation: str, n_steps: int) -> str:
    """Build a subquery of hits per weight combination and ``part`` of ``relation``, ranked by ``place`` (1 is best)."""
    return f"""(
        WITH weights AS (
            SELECT i::INT AS iso_step, j::INT AS ae_step, i / {n_steps} AS w_iso, j / {n_steps} AS w_ae,
                ({n_steps} - i - j) / {n_steps} AS w_gmm
            FROM range({n_steps + 1}) iso(i), range({n_steps + 1}) ae(j) WHERE i + j <= {n_steps}
        ),
        sized AS (SELECT *, count(*) OVER (PARTITION BY part) AS n_rows, greatest(1, n_rows // 100) AS k FROM {relation}),
        tried AS (
            SELECT part, n_rows, k, iso_step, ae_step, w_iso, w_ae, w_gmm,
                list_sum(max_by(is_fraud, ({WEIGHTED_SCORE}, -transaction_id), k))::BIGINT AS hits
            FROM sized, weights GROUP BY ALL
        )
        SELECT *, row_number() OVER (PARTITION BY part ORDER BY hits DESC, iso_step, ae_step) AS place,
            count(*) OVER (PARTITION BY part, hits) AS n_best
        FROM tried
    )"""


GRID_PRECISIONS = f"SELECT iso_step, ae_step, w_iso, w_ae, w_gmm, {_METRIC_COLUMNS} FROM {_grid_search_sql(_UNGROUPED_SCORES, 20)}"

BEST_WEIGHTS = f"SELECT w_iso, w_ae, w_gmm, {_METRIC_COLUMNS} FROM {_grid_search_sql(_UNGROUPED_SCORES, 20)} WHERE place = 1"

BEST_FINE_WEIGHTS = f"SELECT w_iso, w_ae, w_gmm, {_METRIC_COLUMNS}, n_best FROM {_grid_search_sql(_UNGROUPED_SCORES, 100)} WHERE place = 1"

BEST_WEIGHTS_BY_PRODUCT = f"""
SELECT part AS product_cd, w_iso, w_ae, w_gmm, n_rows, {_METRIC_COLUMNS}
FROM {_grid_search_sql(f"(SELECT *, coalesce(product_cd, 'missing') AS part FROM {LABELLED_ROWS})", 20)} WHERE place = 1
"""

SCENARIO_PRECISIONS = f"""
WITH scenarios(scenario, iso, ae, gmm) AS (
    VALUES ('default', 0.4::DOUBLE, 0.3::DOUBLE, 0.3::DOUBLE), ('equal', 1, 1, 1), ('no_gmm', 1, 0.5, 0),
        ('mostly_ae', 0.2, 0.8, 0.05), ('zero', 0, 0, 0)
),
scores AS (
    SELECT *, {render_per_column("{0} / coalesce(nullif(iso + ae + gmm, 0), 1) AS w_{0}", ["iso", "ae", "gmm"])},
        {WEIGHTED_SCORE} AS score
    FROM {LABELLED_ROWS}, scenarios
)
SELECT scenario, w_iso, w_ae, w_gmm, rank_no AS k, hits, {ROUNDED_PRECISION} AS precision_at_k, {LIFT} AS lift
FROM {rank_sql("scores", "scenario")} WHERE {AT_ONE_PERCENT}
"""

HOLDOUT_PRECISIONS = f"""
WITH subsets AS (
    SELECT *, row_number() OVER (ORDER BY transaction_dt DESC, transaction_id DESC) AS age,
        if(age <= count(*) OVER () // 5, 'holdout', 'tune') AS part
    FROM (SELECT DISTINCT * FROM {LABELLED_ROWS})
),
chosen AS (SELECT iso_step, ae_step FROM {_grid_search_sql("subsets", 20)} WHERE part = 'tune' AND place = 1)
SELECT part AS subset, w_iso, w_ae, w_gmm, n_rows, {_METRIC_COLUMNS}
FROM {_grid_search_sql("subsets", 20)} JOIN chosen USING (iso_step, ae_step)
"""

RUN_METRICS = f"""
WITH best AS (SELECT w_iso, w_ae, w_gmm FROM ({BEST_WEIGHTS})),
scores AS (SELECT transaction_id, is_fraud, {UNNEST_ALL_SCORES} FROM {LABELLED_ROWS}, best)
SELECT detector || '_pr_auc' AS metric_name, {AVERAGE_PRECISION_SQL} AS metric_value
FROM {thresholds("scores", "detector")} GROUP BY detector
UNION ALL SELECT detector || '_prec_at_1pct', hits / rank_no FROM {rank_sql("scores", "detector")} WHERE {AT_ONE_PERCENT}
UNION ALL SELECT unnest(['w_iso', 'w_ae', 'w_gmm']), unnest([w_iso, w_ae, w_gmm]) FROM best
"""
