"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from cardsieve.plans.common_sql import (
    FILLED_TEXT,
    FINITE_OR_NULL,
    NAN_TO_NULL,
    NUMERIC_COLUMNS,
    PAYMENT_TIME,
    TEST_TYPES,
    TEXT_COLUMNS,
    render_by_type,
    unpivot_sql,
    joined,
    packed,
)
from cardsieve.plans.encoding_sql import level_counts_sql
from cardsieve.sources.schemas import SCHEMAS

_TRANSACTION_CATEGORICAL_COLUMNS = [
    name for name in TEXT_COLUMNS if name in SCHEMAS["train_transaction"]
]
_TRANSACTION_NUMERIC_COLUMNS = [
    name for name in NUMERIC_COLUMNS if name in SCHEMAS["train_transaction"]
]

JOINED_TRANSACTIONS = f"SELECT {packed(render_by_type(TEST_TYPES, double=NAN_TO_NULL))} FROM {joined('test', distinct=True)}"

LEVEL_FREQUENCIES = f"""
SELECT column_name, value AS level_text, n_rows, share AS level_share, kept
FROM {level_counts_sql(unpivot_sql("train_transaction", _TRANSACTION_CATEGORICAL_COLUMNS, FILLED_TEXT))}
"""

COLUMN_STATISTICS = f"""
SELECT column_name, count(value) AS n_values, count(*) - count(value) AS n_missing, avg(value) AS mean_value,
    stddev_pop(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("train_transaction", _TRANSACTION_NUMERIC_COLUMNS, FINITE_OR_NULL)} GROUP BY column_name
"""

HOURLY_ALERTS = f"""
SELECT date_trunc('hour', {PAYMENT_TIME}) AS hour_start, count(*) AS n_rows, count(*) FILTER (is_alert) AS n_alerts,
    count(*) FILTER (is_alert AND is_fraud IN (0, 1)) AS n_settled, count(*) FILTER (is_alert AND is_fraud = 1) AS hits,
    hits / nullif(n_settled, 0) AS alert_precision
FROM (SELECT DISTINCT *, isfinite(iso_score) AND iso_score > 0 AS is_alert FROM scored_transaction) GROUP BY hour_start
"""
