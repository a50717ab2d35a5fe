"""Joins that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cardsieve.functions.sqltext import quoted
from cardsieve.session import run_concurrently
from cardsieve.sources.schemas import ID
from cardsieve.sources.workspace import checkpoint

# A partition key that differs from every join key, so Spark never optimises the repartition away as redundant.
ID_HASH = f"xxhash64(bigint({ID}))"

BROADCAST_BYTES = 32 << 20
_SALT_COLUMN = "_salt"
_N_SALTS = 1024

# An id is hot from about this many rows. Ids beyond the top _MAX_HOT_IDS each hold under 0.1% of rows and are not salted.
_HOT_ID_THRESHOLD = 3_000
_MAX_HOT_IDS = 1_000
_ID_SAMPLE_RATE = 0.001


def enrich(
    transactions_df: DataFrame, facts_df: DataFrame, join_keys: Sequence[str] = (ID,)
) -> DataFrame:
    """Left-join ``facts_df``. Non-key columns present on both sides are suffixed with ``_x`` and ``_y``."""
    shared_cols = (set(transactions_df.columns) & set(facts_df.columns)) - set(
        join_keys
    )
    if shared_cols:
        transactions_df = transactions_df.withColumnsRenamed(
            {name: f"{name}_x" for name in shared_cols}
        )
        facts_df = facts_df.withColumnsRenamed(
            {name: f"{name}_y" for name in shared_cols}
        )
    return transactions_df.join(facts_df, list(join_keys), "left")


class HotIds(NamedTuple):
    """The hot ids on each side of a join, mapped to their number of salt buckets.

    Adaptive query execution alone does not split them enough, because it measures skew in bytes and duplicates compress
    very well. It also cannot split the right side of a left join.
    """

    of_transactions: dict[int, int]
    of_facts: dict[int, int]

    @classmethod
    def find(cls, transactions_df: DataFrame, facts_df: DataFrame) -> HotIds | None:
        """Sample both sides for hot ids, returning None if there are none. Sampling affects balance, never the result."""
        left, right = run_concurrently(
            facts_df.sparkSession,
            lambda: _find_hot_ids(transactions_df),
            lambda: _find_hot_ids(facts_df),
        )
        # An id that is hot on both sides uses a square grid of salts to limit the replication of each side.
        n_salts = dict.fromkeys(left | right, _N_SALTS) | dict.fromkeys(
            left & right, math.isqrt(_N_SALTS)
        )
        return (
            cls(
                *(
                    {hot_id: n_salts[hot_id] for hot_id in side}
                    for side in (left, right)
                )
            )
            if n_salts
            else None
        )

    def enrich(self, transactions_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        """Run ``enrich`` as a salted join, spreading the pairs of left and right salt buckets across tasks.

        Duplicates differ only by row position, so salts are derived from it. Both inputs must therefore be direct file
        scans, which a retried task reads in the same order.
        """
        n_left_salts, n_right_salts = map(_salt_count, self)
        row_id = F.monotonically_increasing_id()
        join_keys = (ID, "_left_part", "_right_part")
        left_df = transactions_df.withColumn(
            join_keys[1], row_id % n_left_salts
        ).withColumn(join_keys[2], _explode_salts(n_right_salts))
        right_df = facts_df.withColumn(join_keys[2], row_id % n_right_salts).withColumn(
            join_keys[1], _explode_salts(n_left_salts)
        )
        joined_df = enrich(
            left_df, right_df.withColumn("_is_match", F.lit(True)), join_keys
        )

        # An id that is hot on the right side always has a match, so drop unmatched rows caused by empty salt buckets.
        return joined_df.filter(F.col("_is_match") | (n_right_salts == 1)).drop(
            "_is_match", *join_keys[1:]
        )


def enrich_skewed(transactions_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Run ``enrich`` on two file-backed tables with arbitrarily skewed ids, salting any hot ones."""
    hot_ids = HotIds.find(transactions_df, facts_df)
    return (
        hot_ids.enrich(transactions_df, facts_df)
        if hot_ids
        else enrich(transactions_df, facts_df)
    )


def _find_hot_ids(df: DataFrame) -> set[int]:
    sample_counts_df = (
        df.select(ID).sample(_ID_SAMPLE_RATE, seed=0).dropna().groupBy(ID).count()
    )
    hot_ids_df = sample_counts_df.filter(
        F.col("count") >= _HOT_ID_THRESHOLD * _ID_SAMPLE_RATE
    ).orderBy(F.desc("count"))
    return {row[ID] for row in hot_ids_df.take(_MAX_HOT_IDS)}


def _salt_count(parts: Mapping[int, int]) -> Column:
    n_salts = F.lit(1)
    for count in set(parts.values()):
        n_salts = F.when(
            F.col(ID).isin([hot_id for hot_id in parts if parts[hot_id] == count]),
            count,
        ).otherwise(n_salts)
    return n_salts.cast("bigint")


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


def deduplicate_by_key(df: DataFrame, key: str = ID) -> DataFrame:
    """Drop redelivered duplicates, keeping one row per ``key``.

    Spark applies the window group limit before the shuffle, so each task shuffles at most one row per key. The result
    is partitioned and sorted by ``key``, which a subsequent join on that key can reuse.
    """
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {quoted(key)} ORDER BY {quoted(key)})"
    )
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def has_unique_ids(df: DataFrame) -> bool:
    """Return whether all ids are non-null and unique."""
    return df.groupBy(ID).count().filter(f"count > 1 OR {ID} IS NULL").isEmpty()


def estimate_row_bytes(table: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in a hash table, in bytes."""
    return " + ".join(
        [
            "24L",
            *(
                _estimate_value_bytes(quoted(field.name), field.dataType)
                for field in table.schema
            ),
        ]
    )


def _estimate_value_bytes(value: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"(8L + coalesce(octet_length({value}), 0))"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimate_value_bytes(
                        f"{value}.{quoted(field.name)}", field.dataType
                    )
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        item_bytes = _estimate_value_bytes("item", kind.elementType)
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {item_bytes}), 8L)"
    return "8L"


class LookupTable(NamedTuple):
    """A table that is unique on ``keys``, with a flag for whether it is known to be small enough to broadcast."""

    table: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def measured(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Checkpoint ``table`` and measure its size in the same pass.

        Spark cannot predict that an aggregate of a large table is small, and would shuffle the large side to find out.
        """
        observation = Observation()
        checkpointed_df = checkpoint(
            table.observe(
                observation,
                F.expr(f"coalesce(sum({estimate_row_bytes(table)}), 0) AS n_bytes"),
            )
        )
        return cls(checkpointed_df, keys, observation.get["n_bytes"] <= BROADCAST_BYTES)

    def hinted(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small."""
        return F.broadcast(self.table) if self.is_small else self.table


def null_safe_join(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary using null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_group_{i}" for i, key in enumerate(join_keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(
        summary.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def join_lookups(
    df: DataFrame, *lookups: LookupTable, how: str = "inner", spread_by: str = ID
) -> DataFrame:
    """Join each lookup to ``df``, using a broadcast join if it is small and a salted shuffle join otherwise.

    The salt is a hash of ``spread_by``. A lookup is replicated only for the (key, salt) pairs that occur in ``df``, so
    the salted lookup never has more rows than ``df``.
    """
    joined_df = salted_df = df.withColumn(
        _SALT_COLUMN, F.expr(f"pmod(xxhash64({quoted(spread_by)}), {_N_SALTS})")
    )
    for lookup in lookups:
        if lookup.is_small:
            joined_df = null_safe_join(joined_df, lookup.hinted(), lookup.keys, how)
        else:
            join_keys = [*lookup.keys, _SALT_COLUMN]
            salted_lookup_df = null_safe_join(
                salted_df.select(*map(quoted, join_keys)).distinct(),
                lookup.table,
                lookup.keys,
            )
            joined_df = null_safe_join(joined_df, salted_lookup_df, join_keys, how)
    return joined_df.drop(_SALT_COLUMN)


def with_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the columns of a one-row-per-group ``summary``. Unlike a window, this does not send each group to one task.

    Rows whose group has no summary are dropped. If ``by`` is empty, all rows form a single group.
    """
    if by:
        return join_lookups(df, LookupTable.measured(summary, by))
    summary_row = summary.first()
    if summary_row is None:
        df, summary_row = df.filter("false"), dict.fromkeys(summary.columns)
    return df.withColumns(
        {name: F.lit(summary_row[name]).cast(dtype) for name, dtype in summary.dtypes}
    )


def compute_join_stats(
    transactions_df: DataFrame, identities_df: DataFrame
) -> DataFrame:
    """Return one row of left-join statistics, computed from per-id counts without running the join."""
    ids_df = transactions_df.selectExpr(ID, "1L AS t", "0L AS i").union(
        identities_df.selectExpr(ID, "0L", "1L")
    )
    id_counts_df = ids_df.groupBy(ID).agg(F.sum("t").alias("t"), F.sum("i").alias("i"))
    metric_exprs = {
        "n_transactions": "t",
        "n_identities": "i",
        "n_transaction_ids": "least(t, 1)",
        "n_identity_ids": "least(i, 1)",
        "n_joined": "t * greatest(i, 1)",
        "n_unmatched": "if(i = 0, t, 0)",
        "n_orphans": "if(t = 0, i, 0)",
    }
    return id_counts_df.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )
