"""Train and test splits of the raw data: transactions, plus identity records for some of them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.joins import ID_HASH, HotIds, enrich, deduplicate_by_key
from cardsieve.session import run_concurrently, get_wide_row_session
from cardsieve.sources.csv_files import csv_path, read_csv
from cardsieve.sources.schemas import ID, LABEL, require_columns
from cardsieve.sources.tables import read_parquet, ensure_parallelism, table_path
from cardsieve.sources.workspace import exists, materialize

SPLIT_NAMES = ("train", "test")


@dataclass(frozen=True)
class Split:
    """The transaction and identity tables of a split, and whether they may contain duplicates."""

    transactions: DataFrame
    identities: DataFrame
    has_copies: bool

    def joined(self, spread_out: bool = False) -> DataFrame:
        """Left join transactions to identities. Duplicate ids fan out in the join.

        ``spread_out`` repartitions the transactions across all cores, even from one small file, for costly later steps.
        """
        if self.has_copies and (
            hot_ids := HotIds.find(self.transactions, self.identities)
        ):
            return hot_ids.enrich(self.transactions, self.identities)
        partition_keys = [] if self.has_copies else [F.expr(ID_HASH)]
        return enrich(
            (
                ensure_parallelism(self.transactions, *partition_keys)
                if spread_out
                else self.transactions
            ),
            self.identities,
        )

    def distinct(self) -> Split:
        """Return the split with both tables deduplicated."""
        return Split(
            deduplicate_by_key(self.transactions),
            deduplicate_by_key(self.identities),
            has_copies=False,
        )

    def limited(self, n_rows: int) -> Split:
        """Limit each table to the ``n_rows`` rows with the lowest ids, for quick experiments."""
        tables = (
            df.orderBy(ID).limit(n_rows) for df in (self.transactions, self.identities)
        )
        return Split(*tables, self.has_copies)

    def column_groups(self) -> list[DataFrame]:
        """Return the joined data as one DataFrame per column group.

        Per-column statistics do not need both sides of the join in one row. Unless duplicates could fan out in the
        join, only the transaction ids are shuffled, never the wide transaction rows.
        """
        if self.has_copies:
            return [self.joined()]
        keys_df = self.transactions.select(
            *(name for name in (ID, LABEL) if name in self.transactions.columns)
        )
        return [self.transactions, enrich(keys_df, self.identities)]


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str, multi_line: bool = False
) -> DataFrame:
    """Read ``<name>.parquet`` with its stored schema, falling back to ``<name>.csv`` with an inferred schema.

    Jobs scan their input more than once, so CSV input is first materialized as a scratch table.
    """
    parquet_source = table_path(data_dir, name)
    csv_source = csv_path(data_dir, name)
    only_csv = not exists(spark, parquet_source) and exists(spark, csv_source)
    df = (
        materialize(read_csv(spark, csv_source, multi_line=multi_line))
        if only_csv
        else read_parquet(spark, parquet_source)
    )
    return require_columns(df, [ID], name)


def read_split(
    spark: SparkSession, data_dir: str, split: str, multi_line: bool = False
) -> Split:
    """Read ``<split>_transaction`` and ``<split>_identity``. Ids in the training split are assumed to be unique.

    Both tables are read in a session tuned for wide rows, which all derived DataFrames inherit.
    """
    spark = get_wide_row_session(spark)
    transactions_df, identities_df = run_concurrently(
        spark,
        lambda: read_raw_table(spark, data_dir, f"{split}_transaction", multi_line),
        lambda: read_raw_table(spark, data_dir, f"{split}_identity", multi_line),
    )
    return Split(transactions_df, identities_df, has_copies=split != "train")


def read_joined_transactions(
    spark: SparkSession, data_dir: str, split: str
) -> DataFrame:
    """Return one joined row per transaction, partitioned for expensive per-row work."""
    raw_split = read_split(spark, data_dir, split)
    return (
        raw_split.distinct().joined()
        if raw_split.has_copies
        else raw_split.joined(spread_out=True)
    )
