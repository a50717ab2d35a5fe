"""DuckDB reference queries for the categorical encoding jobs."""

from cardsieve.plans.common_sql import (
    FILLED_TEXT,
    FINITE_OR_NULL,
    TEXT_COLUMNS,
    unpivot_sql,
    render_per_column,
    joined,
)
from cardsieve.sources.schemas import CODE_COLUMNS

_TRAIN = joined("train")
_TEST = joined("test", distinct=True)
_PIVOT_LEVEL = "max(level) FILTER (column_name = '{0}') AS {0}"
_PIVOT_FREQUENCY = (
    "coalesce(max(share) FILTER (column_name = '{0}'), 0)::FLOAT AS {0}_freq"
)


def level_counts_sql(relation: str) -> str:
    """Build a subquery with ``n_rows``, ``share`` and the ``kept`` flag per column and value, excluding nulls."""
    return f"""(
        SELECT column_name, value, count(*) AS n_rows, n_rows / sum(n_rows) OVER whole AS share,
            n_rows * 100 > sum(n_rows) OVER whole AS kept
        FROM {relation} WHERE value IS NOT NULL GROUP BY column_name, value WINDOW whole AS (PARTITION BY column_name)
    )"""


def grouped_levels_sql(relation: str) -> str:
    """Build a subquery mapping each string value to its null-filled, grouped ``level`` and training ``share``."""
    return f"""(
        WITH counts AS (SELECT *, if(kept, value, '__rare__') AS level FROM {_TRAIN_LEVEL_COUNTS}),
        shares AS (SELECT column_name, level, sum(n_rows) / (SELECT count(*) FROM {_TRAIN}) AS share
            FROM counts GROUP BY column_name, level),
        grouped AS (SELECT transaction_id, column_name, coalesce(level, '__rare__') AS level
            FROM {unpivot_sql(relation, TEXT_COLUMNS, FILLED_TEXT)} LEFT JOIN counts USING (column_name, value))
        FROM grouped LEFT JOIN shares USING (column_name, level)
    )"""


_TRAIN_LEVEL_COUNTS = level_counts_sql(unpivot_sql(_TRAIN, TEXT_COLUMNS, FILLED_TEXT))
_RAW_TEST_LEVELS_WITH_COUNTS = f"""
{unpivot_sql(_TEST, TEXT_COLUMNS, "{0}")} LEFT JOIN {level_counts_sql(unpivot_sql(_TRAIN, TEXT_COLUMNS, "{0}"))} USING (column_name, value)
"""
_UNPIVOTED_CODES = unpivot_sql("train_transaction", CODE_COLUMNS, FINITE_OR_NULL)

LEVEL_FREQUENCIES = f"SELECT column_name, value AS level_text, n_rows, share AS level_share, kept FROM {_TRAIN_LEVEL_COUNTS}"

GROUPED_LEVELS = f"""
SELECT transaction_id, {render_per_column(_PIVOT_LEVEL, TEXT_COLUMNS)}
FROM (SELECT *, if(kept, value, '__rare__') AS level FROM {_RAW_TEST_LEVELS_WITH_COUNTS}) GROUP BY transaction_id
"""

CATEGORICAL_FREQUENCIES = f"SELECT transaction_id, {render_per_column(_PIVOT_FREQUENCY, TEXT_COLUMNS)} FROM {_RAW_TEST_LEVELS_WITH_COUNTS} GROUP BY transaction_id"

GROUPED_LEVELS_WITH_FREQUENCIES = f"""
SELECT transaction_id, {render_per_column(_PIVOT_LEVEL, TEXT_COLUMNS)}, {render_per_column(_PIVOT_FREQUENCY, TEXT_COLUMNS)}
FROM {grouped_levels_sql(_TEST)} GROUP BY transaction_id
"""

CODE_FREQUENCIES = f"""
SELECT transaction_id, {render_per_column(_PIVOT_FREQUENCY, CODE_COLUMNS)}
FROM {_UNPIVOTED_CODES} LEFT JOIN {level_counts_sql(_UNPIVOTED_CODES)} USING (column_name, value) GROUP BY transaction_id
"""

UNSEEN_LEVELS = f"""
SELECT column_name, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_rare,
    count(*) FILTER (kept IS NULL) AS n_unseen, count(DISTINCT value) FILTER (kept IS NULL) AS n_unseen_levels
FROM {unpivot_sql(_TEST, TEXT_COLUMNS, FILLED_TEXT)} LEFT JOIN {_TRAIN_LEVEL_COUNTS} USING (column_name, value) GROUP BY column_name
"""

UPDATED_LEVEL_COUNTS = f"""
SELECT column_name, value AS level_text, coalesce(earlier.n_rows, 0) AS n_before, later.n_rows AS n_after,
    later.share AS share_after, coalesce(earlier.kept, false) AS kept_before, later.kept AS kept_after
FROM {level_counts_sql(unpivot_sql(f"({_TRAIN} UNION ALL BY NAME {_TEST})", TEXT_COLUMNS, FILLED_TEXT))} later
LEFT JOIN {_TRAIN_LEVEL_COUNTS} earlier USING (column_name, value)
WHERE kept_before OR kept_after
"""
