"""Upserts score updates into a table with one row per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.scores import HAS_LABEL, SCORE_COLUMNS
from cardsieve.sources.schemas import ID, LABEL


def upsert_scores(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df`` by id, in order of ``file_name`` and ``line_no``.

    An update overwrites all three scores, but overwrites the label only if the new label is 0 or 1. The target's
    ``source_file`` column records the file that last changed each row, so replayed or out-of-order files never revert
    newer data. Updates are aggregated to one per id before the shuffle.
    """
    latest_updates_df = updates_df.groupBy(ID).agg(
        F.expr(f"max(struct(file_name, line_no, {', '.join(SCORE_COLUMNS)})) AS last"),
        F.expr(
            f"(max(struct(file_name, line_no, {LABEL})) FILTER (WHERE {HAS_LABEL})).{LABEL} AS last_label"
        ),
    )
    is_newer = "last.file_name >= coalesce(source_file, '')"
    return target_df.join(latest_updates_df, ID, "full").selectExpr(
        ID,
        f"if({is_newer}, coalesce(last_label, {LABEL}), coalesce({LABEL}, last_label)) AS {LABEL}",
        *(
            f"if({is_newer}, last.{score}, {score}) AS {score}"
            for score in SCORE_COLUMNS
        ),
        "greatest(last.file_name, source_file) AS source_file",
    )
