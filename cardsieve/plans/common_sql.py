"""SQL fragments shared by the jobs' DuckDB reference queries. Tables are read through views of the same name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from cardsieve.sources.schemas import COLUMN_FAMILIES, ID, LABEL, SCHEMAS

TRAIN_TYPES = SCHEMAS["train_transaction"] | SCHEMAS["train_identity"]
TEST_TYPES = SCHEMAS["test_transaction"] | SCHEMAS["test_identity"]
TEXT_COLUMNS = [name for name, dtype in TEST_TYPES.items() if dtype == "string"]
DOUBLE_COLUMNS = [name for name, dtype in TEST_TYPES.items() if dtype == "double"]
NUMERIC_COLUMNS = [
    name for name in TRAIN_TYPES if name not in (ID, LABEL, *TEXT_COLUMNS)
]

FINITE_OR_NULL = "CASE WHEN isfinite({0}) THEN {0}::DOUBLE END"
NAN_TO_NULL = "CASE WHEN NOT isnan({0}) THEN {0} END"
FILLED_TEXT = "coalesce({0}, 'missing')"


def render_per_column(template: str, columns: Iterable[str]) -> str:
    """Render the template for each column and join the results with commas."""
    return ", ".join(template.format(name) for name in columns)


def joined(split: str, distinct: bool = False) -> str:
    from_clause = (
        f"{split}_transaction LEFT JOIN {split}_identity USING (transaction_id)"
    )
    return f"(SELECT {'DISTINCT' if distinct else ''} * FROM {from_clause})"


def unpivot_sql(
    table: str, columns: Iterable[str], value_template: str, keep: str = ID
) -> str:
    """Build a subquery that unpivots ``columns`` to one row per cell, with ``column_name`` and ``value``."""
    names = render_per_column("'{0}'", columns)
    values = render_per_column(value_template, columns)
    return f"(SELECT {keep}, unnest([{names}]) AS column_name, unnest([{values}]) AS value FROM {table})"


def render_by_type(dtypes: Mapping[str, str], **templates: str) -> dict[str, str]:
    """Render each column with the template for its type, leaving it unchanged if there is none."""
    return {
        name: templates.get(dtype, "{0}").format(name) for name, dtype in dtypes.items()
    }


def packed(expressions: Mapping[str, str]) -> str:
    """Build a select list that packs each family of numbered columns into one list column."""
    family_by_column = {
        member: family
        for family, members in COLUMN_FAMILIES.items()
        for member in members
    }
    columns = {}
    for name, sql in expressions.items():
        columns.setdefault(family_by_column.get(name, name), []).append(sql)
    return ", ".join(
        (
            f"[{', '.join(exprs)}] AS {name}"
            if name in COLUMN_FAMILIES
            else f"{exprs[0]} AS {name}"
        )
        for name, exprs in columns.items()
    )


def union_splits_sql(template: str) -> str:
    """Substitute ``{split}`` and ``{joined}`` for the train and test splits, and union the two queries."""
    queries = (
        template.replace("{split}", split).replace("{joined}", joined(split))
        for split in ("train", "test")
    )
    return " UNION ALL ".join(f"({query})" for query in queries)


TRAINING_MEDIANS = f"""(
    SELECT {render_per_column(f"coalesce(median({FINITE_OR_NULL}), 0) AS {{0}}_median", NUMERIC_COLUMNS)} FROM {joined("train")}
)"""
MEDIAN_FILLED = f"coalesce({FINITE_OR_NULL}, {{0}}_median)"
PAYMENT_TIME = "(TIMESTAMP '2017-11-30' + to_seconds(transaction_dt))"

SAVED_WEIGHTS = f"""(
    SELECT {render_per_column("max(setting_value) FILTER (setting_name = '{0}') AS w_{0}", ["iso", "ae", "gmm"])} FROM model_setting
)"""
WEIGHTED_SCORE = "w_iso * iso_score + w_ae * ae_score + w_gmm * gmm_score"
FULLY_SCORED = "isfinite(iso_score) AND isfinite(ae_score) AND isfinite(gmm_score)"
LABELLED_ROWS = (
    f"(SELECT * FROM scored_transaction WHERE is_fraud IN (0, 1) AND {FULLY_SCORED})"
)
UNNEST_DETECTOR_SCORES = "unnest(['iso', 'ae', 'gmm']) AS detector, unnest([iso_score, ae_score, gmm_score]) AS score"
UNNEST_ALL_SCORES = f"""
    unnest(['iso', 'ae', 'gmm', 'ensemble']) AS detector,
    unnest([iso_score, ae_score, gmm_score, {WEIGHTED_SCORE}]) AS score
"""


def rank_sql(table: str, partition_by: str, tiebreak: str = ID) -> str:
    """Build a subquery adding ``rank_no`` by ``score``, cumulative ``hits``, ``n_rows`` and ``n_frauds`` per group."""
    return f"""(
        SELECT *, row_number() OVER so_far AS rank_no, (sum(is_fraud) OVER so_far)::BIGINT AS hits,
            count(*) OVER whole AS n_rows, (sum(is_fraud) OVER whole)::BIGINT AS n_frauds
        FROM {table}
        WINDOW whole AS (PARTITION BY {partition_by}),
            so_far AS (PARTITION BY {partition_by} ORDER BY score DESC, {tiebreak} ROWS UNBOUNDED PRECEDING)
    )"""


def thresholds(table: str, partition_by: str) -> str:
    """Build a subquery with one row per group and distinct ``score``.

    Each row has the ``frauds`` at that score, the ``n_alerts`` and ``hits`` at or above it, and the group's
    ``n_frauds``.
    """
    return f"""(
        SELECT {partition_by}, score, sum(is_fraud) AS frauds, (sum(count(*)) OVER so_far)::BIGINT AS n_alerts,
            (sum(sum(is_fraud)) OVER so_far)::BIGINT AS hits,
            (sum(sum(is_fraud)) OVER (PARTITION BY {partition_by}))::BIGINT AS n_frauds
        FROM {table} GROUP BY {partition_by}, score WINDOW so_far AS (PARTITION BY {partition_by} ORDER BY score DESC)
    )"""


AVERAGE_PRECISION_SQL = (
    "coalesce(sum(frauds * hits / n_alerts) / nullif(max(n_frauds), 0), 0)"
)
AT_ONE_PERCENT = "rank_no = greatest(1, n_rows // 100)"
JOIN_REPORT_CUTOFFS = "JOIN (VALUES (1), (5), (10)) depths(top_pct) ON rank_no = greatest(1, n_rows * top_pct // 100)"
ROUNDED_PRECISION = "round(hits / rank_no, 6)"
LIFT = f"{ROUNDED_PRECISION} / nullif(n_frauds / n_rows, 0)"
