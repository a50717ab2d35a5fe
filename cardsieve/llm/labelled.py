"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.sources.workspace import checkpoint


def sample_labels(
    labels_df: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return up to ``max_examples`` distinct pairs of ``doc_id`` and numeric ``label``, with a broadcast hint.

    The pairs with the smallest ID hashes are selected, so the sample does not depend on row order. Rows with a null ID
    or without a finite label are dropped. A document with two different labels yields one example per label.
    """
    pairs_df = labels_df.select(
        F.col("doc_id").cast("bigint"), labels_df[label_column].cast("double")
    ).toDF("doc_id", "label")
    valid_df = pairs_df.filter(
        "doc_id IS NOT NULL AND abs(label) < double('inf')"
    ).distinct()
    return F.broadcast(
        checkpoint(
            valid_df.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(
                max_examples
            )
        )
    )
