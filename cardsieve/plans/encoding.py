"""Jobs that fit categorical encoders on the training split, apply them to test data, and report on levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.features.encoders import FrequencyEncoder, RareLevelGrouper
from cardsieve.features.levels import (
    RARE_SHARE,
    count_levels,
    fill_null_levels,
    is_frequent,
    merge_level_counts,
    get_total_row_count,
    join_level_counts,
    with_shares,
)
from cardsieve.operators.reshape import text_columns
from cardsieve.operators.sketches import approx_frequent, approx_level_counts
from cardsieve.session import run_concurrently
from cardsieve.sources.schemas import CODE_COLUMNS, ID
from cardsieve.sources.splits import (
    read_joined_transactions,
    read_raw_table,
    read_split,
)
from cardsieve.sources.tables import table_path
from cardsieve.sources.workspace import new_scratch_path


def _read_test_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID and string columns of the deduplicated test transactions."""
    test_df = read_joined_transactions(spark, data_dir, "test")
    return test_df.select(ID, *text_columns(test_df))


def level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each training level, and whether it meets the frequency threshold."""
    train = read_split(spark, data_dir, "train")
    return with_shares(
        count_levels(fill_null_levels(train.column_groups())),
        train.transactions.count(),
    )


def rare_level_grouping(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the frequent training levels and map all other levels in the test split to the rare level."""
    grouper = RareLevelGrouper.fit(read_split(spark, data_dir, "train").column_groups())
    grouper.save(spark, work_dir or new_scratch_path(spark, "levels"))
    return grouper.transform(_read_test_categoricals(spark, data_dir))


def rare_then_frequency_encoding(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the model's encoding pipeline to test data: fill nulls, group rare levels, and add training frequencies."""
    grouper = RareLevelGrouper.fit(
        fill_null_levels(read_split(spark, data_dir, "train").column_groups())
    )
    grouper.save(spark, work_dir or new_scratch_path(spark, "levels"))
    return grouper.encode(_read_test_categoricals(spark, data_dir))


def frequency_encoding(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the training frequency of every level, including rare ones, and frequency-encode the test split."""
    encoder = FrequencyEncoder.fit(read_split(spark, data_dir, "train").column_groups())
    encoder.save(work_dir or new_scratch_path(spark, "frequencies"))
    return encoder.transform(_read_test_categoricals(spark, data_dir)).select(
        ID, *encoder.output_columns
    )


def card_address_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply a frequency encoder on the numeric card and address codes of the training transactions."""
    codes_df = read_raw_table(spark, data_dir, "train_transaction").select(
        ID, *CODE_COLUMNS
    )
    encoder = FrequencyEncoder.fit(codes_df, CODE_COLUMNS)
    return encoder.transform(codes_df).select(ID, *encoder.output_columns)


def unseen_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test transactions whose level was frequent, rare or unseen in training, per string column."""
    train = read_split(spark, data_dir, "train")
    test_counts = count_levels(
        fill_null_levels(_read_test_categoricals(spark, data_dir))
    )
    joined_counts = join_level_counts(
        count_levels(fill_null_levels(train.column_groups())), test_counts
    )
    is_frequent_expr = is_frequent("n_before", train.transactions.count())
    return joined_counts.groupBy("column_name").agg(
        F.expr(f"sum(if({is_frequent_expr}, n_after, 0)) AS n_kept"),
        F.expr(
            f"sum(if(n_before > 0 AND NOT {is_frequent_expr}, n_after, 0)) AS n_rare"
        ),
        F.expr("sum(if(n_before = 0, n_after, 0)) AS n_unseen"),
        F.expr("count_if(n_before = 0) AS n_unseen_levels"),
    )


def encoder_incremental_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the training ``level_counts``, merge in the test batch, and return levels frequent before or after."""
    path = table_path(
        work_dir or new_scratch_path(spark, "level-counts"), "level_counts"
    )
    before_df = merge_level_counts(
        spark, path, read_split(spark, data_dir, "train").column_groups(), batch_no=0
    )
    after_df = merge_level_counts(
        spark, path, _read_test_categoricals(spark, data_dir), batch_no=1
    )
    total_before, total_after = run_concurrently(
        spark,
        lambda: get_total_row_count(before_df),
        lambda: get_total_row_count(after_df),
    )
    changes_df = join_level_counts(before_df, after_df).selectExpr(
        "*",
        f"n_after / {total_after}L AS share_after",
        f"{is_frequent('n_before', total_before)} AS kept_before",
        f"{is_frequent('n_after', total_after)} AS kept_after",
    )
    return changes_df.filter("kept_before OR kept_after")


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string and code column, to size the encoders before fitting them."""
    column_groups = read_split(spark, data_dir, "train").column_groups()
    return approx_level_counts(
        column_groups, [*text_columns(column_groups), *CODE_COLUMNS]
    )


def approx_frequent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent levels without counting the long tail. May include levels just below the encoders' threshold."""
    column_groups = fill_null_levels(
        read_split(spark, data_dir, "train").column_groups()
    )
    return approx_frequent(column_groups, text_columns(column_groups), RARE_SHARE)
