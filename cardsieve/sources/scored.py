"""Readers for ``scored_transaction``: transactions with three detector scores and, once settled, a label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.scores import DETECTOR_SCORES, HAS_LABEL_AND_SCORES
from cardsieve.sources.tables import read_table


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_transaction")


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows usable for measuring precision: those with a settled label and three finite scores."""
    return read_scores(spark, data_dir).filter(HAS_LABEL_AND_SCORES)


def rename_scores_by_detector(scores_df: DataFrame) -> DataFrame:
    """Rename each score column to the name of its detector."""
    return scores_df.withColumnsRenamed(
        {column: detector for detector, column in DETECTOR_SCORES.items()}
    )
