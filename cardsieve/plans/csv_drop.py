"""Jobs over landing-zone CSV files, read from the ``csv_line`` table or, if it is absent, the ``csv`` directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.numbers import finite_or_default
from cardsieve.functions.scores import (
    HAS_SCORES,
    HAS_LABEL_AND_SCORES,
    SCORE_COLUMNS,
    Weights,
)
from cardsieve.operators.csv_lines import CsvLines
from cardsieve.operators.joins import enrich_skewed
from cardsieve.operators.upsert import upsert_scores
from cardsieve.plans.reports import write_dashboard
from cardsieve.session import run_concurrently
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.csv_files import read_landing_lines
from cardsieve.sources.model_store import load_weights
from cardsieve.sources.schemas import CSV_COLUMNS, ID, LABEL
from cardsieve.sources.scored import read_scores
from cardsieve.sources.tables import table_path, write_table
from cardsieve.sources.workspace import new_scratch_path, materialize

logger = logging.getLogger(__name__)

_REPORT_COLUMNS = sorted([LABEL, *SCORE_COLUMNS])


def _read_csv_lines(
    spark: SparkSession, data_dir: str, name_prefix: str = ""
) -> CsvLines:
    return CsvLines(read_landing_lines(spark, data_dir), name_prefix)


def _get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def ingest_csv_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join all transaction and identity files into ``interim_csv``, writing invalid lines to ``quarantine``."""
    work_dir = work_dir or new_scratch_path(spark, "ingest")

    def parse_files(file_type: str) -> DataFrame:
        parsed_df = _read_csv_lines(spark, data_dir, f"{file_type}_").parsed(
            CSV_COLUMNS[file_type], key=ID
        )
        return materialize(
            parsed_df.withColumn(
                "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
            )
        )

    transactions_df, identities_df = run_concurrently(
        spark, lambda: parse_files("transaction"), lambda: parse_files("identity")
    )
    enriched_df = enrich_skewed(
        transactions_df.filter("reason IS NULL"),
        identities_df.filter("reason IS NULL").select(*CSV_COLUMNS["identity"]),
    )
    output_df = enriched_df.select(
        "file_name", "line_no", *(CSV_COLUMNS["transaction"] | CSV_COLUMNS["identity"])
    )
    interim_df, _ = run_concurrently(
        spark,
        lambda: write_table(output_df, work_dir, "interim_csv"),
        lambda: write_table(
            _get_rejected_lines(transactions_df).union(
                _get_rejected_lines(identities_df)
            ),
            work_dir,
            "quarantine",
        ),
    )
    return interim_df


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the invalid lines of all files to ``quarantine``, each with a rejection reason for the file's sender."""
    numeric_schema = {
        name: dtype
        for schema in CSV_COLUMNS.values()
        for name, dtype in schema.items()
        if dtype != "string"
    }
    rejected_df = _get_rejected_lines(
        _read_csv_lines(spark, data_dir).parsed(numeric_schema, key=ID)
    )
    return write_table(
        rejected_df, work_dir or new_scratch_path(spark, "rejects"), "quarantine"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in every file from all of its values."""
    return _read_csv_lines(spark, data_dir).inferred_schemas()


def scored_files_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each scored file has the label and all three score columns, and count its lines usable in reports."""
    scored_lines = _read_csv_lines(spark, data_dir, "scored_")
    counts_df = (
        scored_lines.parsed(CSV_COLUMNS["scored"])
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr(f"count_if({HAS_LABEL_AND_SCORES}) AS n_usable"),
        )
    )
    validation_df = scored_lines.lacking(_REPORT_COLUMNS).selectExpr(
        "file_name", "lacking = '' AS accepted", "lacking"
    )
    return validation_df.join(counts_df, "file_name", "left").fillna(0)


def scored_files_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the scored files into the ``scores`` table, initialised with one row per id of ``scored_transaction``.

    Each run writes a new table version that is visible only once complete, so the job is safe to interrupt and rerun.
    """
    score_exprs = (f"{finite_or_default(score)} AS {score}" for score in SCORE_COLUMNS)
    export_df = read_scores(spark, data_dir).selectExpr(ID, LABEL, *score_exprs)
    initial_df = export_df.distinct().withColumn(
        "source_file", F.lit(None).cast("string")
    )
    version_log = BatchLog(
        spark,
        table_path(work_dir or new_scratch_path(spark, "upsert"), "scores"),
        initial_df.schema,
    )
    if not version_log.batches():
        version_log.write(initial_df, 0)
    parsed_df = _read_csv_lines(spark, data_dir, "scored_").parsed(
        CSV_COLUMNS["scored"]
    )
    updates_df = parsed_df.filter(f"{ID} IS NOT NULL AND {HAS_SCORES}")
    return version_log.write(
        upsert_scores(version_log.latest(), updates_df), version_log.batches()[-1] + 1
    )


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    weights: Weights | None = None,
) -> DataFrame:
    """Write ``precision_curves`` and ``precision_table`` for each scored file, and return ``precision_table``.

    ``weights`` falls back to the saved or default weights and is normalised before use. Files missing a required
    column are recorded in ``refused_files``.
    """
    work_dir = work_dir or new_scratch_path(spark, "dashboard")
    scored_lines = _read_csv_lines(spark, data_dir, "scored_")
    valid_df = (
        scored_lines.parsed(CSV_COLUMNS["scored"])
        .filter(HAS_LABEL_AND_SCORES)
        .select("file_name", "line_no", *_REPORT_COLUMNS)
    )
    scores_df, weights, _ = run_concurrently(
        spark,
        lambda: materialize(valid_df),
        lambda: weights or load_weights(spark, data_dir),
        lambda: _log_rejected_files(scored_lines, work_dir),
    )
    return write_dashboard(
        scores_df, weights.normalised(), work_dir, by=["file_name"], tiebreak="line_no"
    )


def _log_rejected_files(scored_lines: CsvLines, work_dir: str) -> None:
    rejected_df = write_table(
        scored_lines.lacking(_REPORT_COLUMNS).filter("lacking != ''"),
        work_dir,
        "refused_files",
    )
    if n_rejected := rejected_df.count():
        logger.warning(
            "%d scored files lack a column; see %s",
            n_rejected,
            table_path(work_dir, "refused_files"),
        )
