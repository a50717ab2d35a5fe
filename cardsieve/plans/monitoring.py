"""Monitoring jobs for feature drift, score drift and label leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.evaluation.drift import ks_by_column, ks_by_period
from cardsieve.evaluation.metrics import column_average_precisions
from cardsieve.functions.calendar import week_start
from cardsieve.functions.scores import DETECTOR_SCORES
from cardsieve.operators.reshape import numeric_columns
from cardsieve.sources.schemas import ID
from cardsieve.sources.scored import rename_scores_by_detector, read_scores
from cardsieve.sources.splits import read_joined_transactions, read_split
from cardsieve.sources.workspace import materialize


def feature_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average precision of each numeric training column, as a model baseline and label leakage check."""
    train_groups = read_split(spark, data_dir, "train").column_groups()
    return column_average_precisions(train_groups, numeric_columns(train_groups))


def feature_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov (KS) statistic per numeric column between training and deduplicated test data."""
    train_groups = read_split(spark, data_dir, "train").column_groups()
    ks_df = ks_by_column(
        train_groups,
        read_joined_transactions(spark, data_dir, "test"),
        numeric_columns(train_groups),
    )
    return ks_df.withColumnsRenamed({"n_baseline": "n_train", "n_current": "n_test"})


def score_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS statistic of each detector's weekly scores against its first week."""
    scores_df = rename_scores_by_detector(read_scores(spark, data_dir)).withColumn(
        "week_start", F.expr(week_start())
    )
    deduplicated_df = materialize(
        scores_df.select(ID, "week_start", *DETECTOR_SCORES).distinct().drop(ID)
    )
    return ks_by_period(
        deduplicated_df, list(DETECTOR_SCORES), "week_start"
    ).withColumnRenamed("column_name", "detector")
