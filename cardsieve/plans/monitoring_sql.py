"""DuckDB reference queries for the drift and label leakage checks."""

from cardsieve.plans.common_sql import (
    AVERAGE_PRECISION_SQL,
    FINITE_OR_NULL,
    MEDIAN_FILLED,
    NUMERIC_COLUMNS,
    PAYMENT_TIME,
    UNNEST_DETECTOR_SCORES,
    TRAINING_MEDIANS,
    unpivot_sql,
    joined,
    thresholds,
)


def _ks_statistic_sql(relation: str, group_by: str) -> str:
    """Build a subquery with the ``ks`` statistic and sizes of the two samples split by ``is_old``, per group."""
    return f"""(
        SELECT {group_by}, max(n_old) AS n_old, max(n_new) AS n_new,
            max(abs(old_so_far / nullif(n_old, 0) - new_so_far / nullif(n_new, 0))) AS ks
        FROM (
            SELECT {group_by}, count(value) FILTER (is_old) OVER so_far AS old_so_far,
                count(value) FILTER (NOT is_old) OVER so_far AS new_so_far,
                count(value) FILTER (is_old) OVER whole AS n_old, count(value) FILTER (NOT is_old) OVER whole AS n_new
            FROM {relation} WINDOW whole AS (PARTITION BY {group_by}), so_far AS (PARTITION BY {group_by} ORDER BY value)
        ) GROUP BY {group_by}
    )"""


COLUMN_AVERAGE_PRECISIONS = f"""
WITH scores AS (
    SELECT column_name, is_fraud, unnest([1, -1]) AS direction, unnest([value, -value]) AS score
    FROM {unpivot_sql(f"{joined('train')}, {TRAINING_MEDIANS}", NUMERIC_COLUMNS, MEDIAN_FILLED, keep="is_fraud")}
),
areas AS (
    SELECT column_name, direction, {AVERAGE_PRECISION_SQL} AS area FROM {thresholds("scores", "column_name, direction")} GROUP BY ALL
)
SELECT column_name, arg_max(area, direction) AS ap_high, arg_min(area, direction) AS ap_low FROM areas GROUP BY ALL
"""

COLUMN_DRIFT = f"""
WITH both_splits AS (
    SELECT *, true AS is_old FROM {unpivot_sql(joined("train"), NUMERIC_COLUMNS, FINITE_OR_NULL)}
    UNION ALL SELECT *, false FROM {unpivot_sql(joined("test", distinct=True), NUMERIC_COLUMNS, FINITE_OR_NULL)}
)
SELECT column_name, n_old AS n_train, n_new AS n_test, ks FROM {_ks_statistic_sql("both_splits", "column_name")}
"""

WEEKLY_SCORE_DRIFT = f"""
WITH scores AS (
    SELECT detector, week_start, score AS value
    FROM (
        SELECT date_trunc('week', {PAYMENT_TIME})::DATE AS week_start, {UNNEST_DETECTOR_SCORES}
        FROM (SELECT DISTINCT * FROM scored_transaction)
    ) WHERE isfinite(score)
),
earliest AS (SELECT detector, value FROM scores QUALIFY week_start = min(week_start) OVER (PARTITION BY detector)),
compared AS (
    SELECT *, false AS is_old FROM scores
    UNION ALL SELECT *, true FROM (SELECT DISTINCT detector, week_start FROM scores) JOIN earliest USING (detector)
)
SELECT detector, week_start, n_new AS n_values, ks FROM {_ks_statistic_sql("compared", "detector, week_start")}
"""
