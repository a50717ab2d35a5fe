"""DuckDB reference queries for the join and cleaning jobs."""

from cardsieve.plans.common_sql import (
    DOUBLE_COLUMNS,
    FILLED_TEXT,
    FINITE_OR_NULL,
    MEDIAN_FILLED,
    NAN_TO_NULL,
    NUMERIC_COLUMNS,
    TEST_TYPES,
    TRAIN_TYPES,
    TRAINING_MEDIANS,
    union_splits_sql,
    render_by_type,
    unpivot_sql,
    render_per_column,
    joined,
    packed,
)

_JOINED_SPLITS_UNION = f"""(
    SELECT 'train' AS split_name, * FROM {joined("train")}
    UNION ALL BY NAME SELECT 'test' AS split_name, * FROM {joined("test")}
)"""

JOINED_SPLITS = f"SELECT split_name, {packed(render_by_type(TRAIN_TYPES, double=NAN_TO_NULL))} FROM {_JOINED_SPLITS_UNION}"

JOINED_SUBSET = f"""
SELECT {packed(render_by_type(TRAIN_TYPES, double=NAN_TO_NULL))}
FROM (FROM train_transaction ORDER BY transaction_id LIMIT 500)
LEFT JOIN (FROM train_identity ORDER BY transaction_id LIMIT 500) USING (transaction_id)
"""

CLEANED_SPLITS = f"""
WITH rounded AS (SELECT * REPLACE ({render_per_column("try_cast({0} AS FLOAT) AS {0}", DOUBLE_COLUMNS)}) FROM {_JOINED_SPLITS_UNION}),
medians AS (SELECT split_name, {render_per_column(f"median({FINITE_OR_NULL}) AS {{0}}_median", DOUBLE_COLUMNS)} FROM rounded GROUP BY split_name)
SELECT split_name, {packed(render_by_type(TRAIN_TYPES, double=f"{MEDIAN_FILLED}::FLOAT", string=FILLED_TEXT))}
FROM rounded JOIN medians USING (split_name)
"""

JOIN_COUNTS = union_splits_sql("""
SELECT '{split}' AS split_name,
    (SELECT count(*) FROM {split}_transaction) AS n_transactions,
    (SELECT count(*) FROM {split}_identity) AS n_identities,
    (SELECT count(DISTINCT transaction_id) FROM {split}_transaction) AS n_transaction_ids,
    (SELECT count(DISTINCT transaction_id) FROM {split}_identity) AS n_identity_ids,
    (SELECT count(*) FROM {joined}) AS n_joined,
    (SELECT count(*) FROM {split}_transaction ANTI JOIN {split}_identity USING (transaction_id)) AS n_unmatched,
    (SELECT count(*) FROM {split}_identity ANTI JOIN {split}_transaction USING (transaction_id)) AS n_orphans
""")

DOWNCAST_TYPES = f"""
SELECT split_name, column_name, if(column_name IN ({render_per_column("'{0}'", DOUBLE_COLUMNS)}), 'double', 'bigint') AS source_type,
    CASE WHEN source_type = 'double' THEN 'float'
        WHEN min(value) >= -2147483648 AND max(value) <= 2147483647 THEN 'int'
        ELSE 'bigint' END AS target_type,
    min(value) AS min_value, max(value) AS max_value,
    if(source_type = 'double', count(*) FILTER (value IS DISTINCT FROM try_cast(value AS FLOAT)), 0) AS n_altered
FROM {unpivot_sql(_JOINED_SPLITS_UNION, ["transaction_id", "is_fraud", *NUMERIC_COLUMNS], FINITE_OR_NULL, keep="split_name")}
WHERE (split_name, column_name) != ('test', 'is_fraud')
GROUP BY split_name, column_name
"""

COLUMN_MEDIANS = f"""
SELECT split_name, column_name, count(value) AS n_values, count(*) - count(value) AS n_missing,
    median(value) AS median_value
FROM {unpivot_sql(_JOINED_SPLITS_UNION, NUMERIC_COLUMNS, FINITE_OR_NULL, keep="split_name")} GROUP BY ALL
"""

IMPUTED_TEST_TRANSACTIONS = f"""
SELECT {packed(render_by_type(TEST_TYPES, double=MEDIAN_FILLED, string=FILLED_TEXT))}
FROM {joined("test", distinct=True)}, {TRAINING_MEDIANS}
"""
