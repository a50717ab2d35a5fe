"""DuckDB reference queries for the feature preparation jobs."""

from cardsieve.plans.common_sql import (
    DOUBLE_COLUMNS,
    FINITE_OR_NULL,
    MEDIAN_FILLED,
    NUMERIC_COLUMNS,
    PAYMENT_TIME,
    TEXT_COLUMNS,
    TRAINING_MEDIANS,
    unpivot_sql,
    render_per_column,
    joined,
    packed,
)
from cardsieve.plans.encoding_sql import grouped_levels_sql

_JOINED_TRAIN = joined("train")
_CALENDAR_FEATURES = f"""(isodow({PAYMENT_TIME}) - 1)::TINYINT AS dow, hour({PAYMENT_TIME})::TINYINT AS hour,
    month({PAYMENT_TIME})::TINYINT AS month"""
_ROUNDED_CYCLIC_FEATURES = render_per_column(
    "round({0}(2 * pi() * hour / 24), 9) AS hour_{0}", ["sin", "cos"]
)
_FREQUENCY_FEATURES = f"""(
    SELECT transaction_id, {render_per_column("max(share) FILTER (column_name = '{0}') AS {0}_freq", TEXT_COLUMNS)}
    FROM {grouped_levels_sql(_JOINED_TRAIN)} GROUP BY transaction_id
)"""
_IMPUTED_NUMERIC_COLUMNS = render_per_column(
    f"{MEDIAN_FILLED} AS {{0}}", NUMERIC_COLUMNS
)
_IMPUTED_TRAIN = f"(SELECT transaction_id, {_IMPUTED_NUMERIC_COLUMNS} FROM {_JOINED_TRAIN}, {TRAINING_MEDIANS})"
_FEATURE_NAMES = [
    *NUMERIC_COLUMNS,
    "dow",
    "hour",
    "month",
    "hour_sin",
    "hour_cos",
    *(f"{name}_freq" for name in TEXT_COLUMNS),
]

UNROUNDED_FEATURES = f"""
SELECT * FROM {_IMPUTED_TRAIN}
JOIN (
    SELECT transaction_id, {_CALENDAR_FEATURES}, {render_per_column("{0}(2 * pi() * hour / 24) AS hour_{0}", ["sin", "cos"])}
    FROM train_transaction
) USING (transaction_id)
JOIN {_FREQUENCY_FEATURES} USING (transaction_id)
"""

_UNPIVOTED_FEATURES = unpivot_sql(
    f"({UNROUNDED_FEATURES})", _FEATURE_NAMES, "{0}::DOUBLE"
)

TIME_FEATURES = f"""
SELECT transaction_id, {PAYMENT_TIME} AS payment_time, {_CALENDAR_FEATURES}, {_ROUNDED_CYCLIC_FEATURES} FROM train_transaction
"""

FRAUD_RATE_BY_WEEKDAY_HOUR = f"""
SELECT dow, hour, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_frauds, avg(is_fraud) AS fraud_rate,
    avg(is_fraud) / (SELECT nullif(avg(is_fraud), 0) FROM train_transaction) AS lift
FROM (SELECT is_fraud, {_CALENDAR_FEATURES} FROM train_transaction) GROUP BY dow, hour
"""

SCALER_STATISTICS = f"""
SELECT column_name AS feature_name, if(min(value) = max(value), min(value), avg(value)) AS mean_value,
    if(min(value) = max(value), 1, stddev_pop(value)) AS std_value,
    (min(value) - mean_value) / std_value AS z_min, (max(value) - mean_value) / std_value AS z_max
FROM {_UNPIVOTED_FEATURES} GROUP BY column_name
"""

_STANDARD_SCALE_EXPR = "if(min({0}) OVER () = max({0}) OVER (), 0, ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ())"

STANDARD_SCALED_COLUMNS = f"""
SELECT transaction_id, {packed({name: _STANDARD_SCALE_EXPR.format(name) for name in NUMERIC_COLUMNS})} FROM {_IMPUTED_TRAIN}
"""

_MINMAX_SCALE_EXPR = (
    f"({MEDIAN_FILLED} - {{0}}_low) / coalesce(nullif({{0}}_high - {{0}}_low, 0), 1)"
)

MINMAX_SCALED_COLUMNS = f"""
SELECT transaction_id, {packed({name: _MINMAX_SCALE_EXPR.format(name) for name in NUMERIC_COLUMNS})}
FROM {joined("test", distinct=True)}, {TRAINING_MEDIANS},
    (SELECT {render_per_column("min({0}) AS {0}_low, max({0}) AS {0}_high", NUMERIC_COLUMNS)} FROM {_IMPUTED_TRAIN})
"""

TRAINING_FEATURES = f"""
WITH rounded AS (SELECT * REPLACE ({render_per_column("try_cast({0} AS FLOAT) AS {0}", DOUBLE_COLUMNS)}) FROM {_JOINED_TRAIN}),
medians AS (SELECT {render_per_column(f"coalesce(median({FINITE_OR_NULL}), 0) AS {{0}}_median", DOUBLE_COLUMNS)} FROM rounded)
SELECT transaction_id, is_fraud,
    {packed({name: f"{MEDIAN_FILLED.format(name)}::FLOAT" if name in DOUBLE_COLUMNS else name for name in NUMERIC_COLUMNS})},
    {_CALENDAR_FEATURES}, {_ROUNDED_CYCLIC_FEATURES}, {packed({f"{name}_freq": f"{name}_freq::FLOAT" for name in TEXT_COLUMNS})}
FROM rounded JOIN {_FREQUENCY_FEATURES} USING (transaction_id), medians
"""
