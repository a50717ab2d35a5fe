"""DuckDB reference queries for the reports on scored transactions."""

from cardsieve.plans.common_sql import (
    AVERAGE_PRECISION_SQL,
    JOIN_REPORT_CUTOFFS,
    AT_ONE_PERCENT,
    UNNEST_ALL_SCORES,
    FULLY_SCORED,
    LABELLED_ROWS,
    LIFT,
    PAYMENT_TIME,
    ROUNDED_PRECISION,
    SAVED_WEIGHTS,
    UNNEST_DETECTOR_SCORES,
    WEIGHTED_SCORE,
    render_per_column,
    rank_sql,
    thresholds,
)

_SCORES = f"""(
    SELECT transaction_id, is_fraud, {PAYMENT_TIME}::DATE AS payment_date, {UNNEST_ALL_SCORES}
    FROM {LABELLED_ROWS}, {SAVED_WEIGHTS}
)"""
_RANKED_SCORES = rank_sql(_SCORES, "detector")
_REVIEW_CANDIDATES = f"""(
    SELECT DISTINCT *, 'ensemble' AS detector, {WEIGHTED_SCORE} AS score
    FROM scored_transaction, {SAVED_WEIGHTS} WHERE {FULLY_SCORED}
)"""
_FLAGGED_CANDIDATES = f"(SELECT *, rank_no <= greatest(1, n_rows // 100) AS is_alert FROM {rank_sql(_REVIEW_CANDIDATES, 'detector')})"
_IN_TOP_PERCENT = """
row_number() OVER (ORDER BY {0}_score DESC, transaction_id) <= greatest(1, count(*) OVER () // 100) AS in_{0}
"""
_PIVOT_PRECISION = (
    f"max({ROUNDED_PRECISION}) FILTER (detector = '{{0}}') AS {{0}}_precision"
)

ENSEMBLE_SCORES = f"""
SELECT DISTINCT transaction_id, CASE WHEN {FULLY_SCORED} THEN {WEIGHTED_SCORE} END AS ensemble_score
FROM scored_transaction, {SAVED_WEIGHTS}
"""

AVERAGE_PRECISION = f"""
SELECT detector, max(n_alerts) AS n_rows, max(n_frauds) AS n_frauds, {AVERAGE_PRECISION_SQL} AS average_precision
FROM {thresholds(_SCORES, "detector")} GROUP BY detector
"""

PRECISION_RECALL_CURVE = f"""
SELECT detector, score AS threshold, n_alerts, hits, hits / n_alerts AS alert_precision,
    hits / nullif(n_frauds, 0) AS recall
FROM {thresholds(f"(SELECT is_fraud, {UNNEST_DETECTOR_SCORES} FROM {LABELLED_ROWS})", "detector")}
"""

PRECISION_CURVE = f"""
SELECT detector, per_mille::INT AS per_mille, rank_no AS k, hits, hits / rank_no AS precision_at_k
FROM {_RANKED_SCORES} JOIN (
    SELECT per_mille, greatest(1, (SELECT count(*) FROM {LABELLED_ROWS}) * per_mille // 1000) AS rank_no
    FROM range(1, 1001) points(per_mille)
) USING (rank_no)
"""

PRECISION_TABLE = f"""
SELECT top_pct, rank_no AS k, {render_per_column(_PIVOT_PRECISION, ["iso", "ae", "gmm", "ensemble"])}
FROM {_RANKED_SCORES} {JOIN_REPORT_CUTOFFS} GROUP BY top_pct, rank_no
"""

LIFT_OVER_RANDOM = f"""
SELECT n_rows, rank_no AS k, hits, {ROUNDED_PRECISION} AS precision_at_k, n_frauds / n_rows AS fraud_rate,
    {LIFT} AS lift
FROM {_RANKED_SCORES} WHERE detector = 'ensemble' AND {AT_ONE_PERCENT}
"""

DAILY_PRECISION = f"""
SELECT payment_date, detector, n_rows, n_frauds, rank_no AS k, hits, hits / rank_no AS precision_at_k
FROM {rank_sql(_SCORES, "payment_date, detector")} WHERE {AT_ONE_PERCENT}
"""

SCORE_RANKS = f"""
SELECT rank_no, transaction_id, is_fraud, score AS ensemble_score, hits, hits / rank_no AS running_precision
FROM {_RANKED_SCORES} WHERE detector = 'ensemble'
"""

REVIEW_QUEUE = f"""
SELECT rank_no, transaction_id, card1, transaction_amt, score AS ensemble_score FROM {_FLAGGED_CANDIDATES} WHERE is_alert
"""

ALERTS_BY_CARD = f"""
SELECT card1, count(*) AS n_rows, count(*) FILTER (is_alert) AS n_alerts,
    count(*) FILTER (is_alert AND is_fraud = 1) AS n_alert_frauds,
    coalesce(sum(transaction_amt) FILTER (is_alert AND isfinite(transaction_amt)), 0) AS alert_amount,
    arg_min(transaction_id, rank_no) AS top_transaction_id, max(score) AS top_score
FROM {_FLAGGED_CANDIDATES} GROUP BY card1
"""

DETECTED_FRAUD_AMOUNTS = f"""
WITH scores AS (
    SELECT transaction_id, is_fraud, if(isfinite(transaction_amt), transaction_amt, 0) AS amount, {UNNEST_ALL_SCORES}
    FROM (SELECT DISTINCT * FROM {LABELLED_ROWS}), {SAVED_WEIGHTS}
),
verdicts AS (SELECT *, rank_no <= greatest(1, n_rows // 100) AS is_caught FROM {rank_sql("scores", "detector")})
SELECT detector, count(*) AS n_frauds, count(*) FILTER (is_caught) AS n_caught, sum(amount) AS fraud_amount,
    sum(if(is_caught, amount, 0)) AS caught_amount, caught_amount / nullif(fraud_amount, 0) AS caught_share
FROM verdicts WHERE is_fraud = 1 GROUP BY detector
"""

DETECTOR_OVERLAP = f"""
SELECT in_iso, in_ae, in_gmm, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_frauds, avg(is_fraud) AS fraud_rate
FROM (SELECT is_fraud, {render_per_column(_IN_TOP_PERCENT, ["iso", "ae", "gmm"])} FROM (SELECT DISTINCT * FROM {LABELLED_ROWS})) GROUP BY ALL
"""

CONTAMINATION_THRESHOLDS = f"""
WITH sorted AS (
    SELECT detector, list(score ORDER BY score) AS scores, count(*) AS n_values, 97 * (n_values - 1) AS hundredths
    FROM (SELECT {UNNEST_DETECTOR_SCORES} FROM scored_transaction) WHERE isfinite(score) GROUP BY detector
),
cut AS (
    SELECT *, scores[hundredths // 100 + 1] AS low, scores[(hundredths + 99) // 100 + 1] AS high,
        low + (high - low) * (hundredths % 100 / 100) AS threshold
    FROM sorted
)
SELECT detector, n_values, threshold, len([score FOR score IN scores IF score > threshold]) AS n_above FROM cut
"""
