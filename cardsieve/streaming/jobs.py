"""Streaming jobs that update tables incrementally. Each processes all available input and returns its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.detectors.ensemble import Ensemble
from cardsieve.features.levels import (
    LEVEL_KEY,
    count_levels,
    fill_null_levels,
    get_total_row_count,
    with_shares,
)
from cardsieve.functions.calendar import hour_start
from cardsieve.functions.numbers import finite_or_default
from cardsieve.functions.scores import ENSEMBLE_SCORE, HAS_LABEL, SCORE_COLUMNS
from cardsieve.operators.cleaning import replace_nans_with_null
from cardsieve.operators.joins import enrich
from cardsieve.operators.reshape import (
    column_name,
    melt_nullable_values,
    numeric_columns,
    pack_numbered_columns,
    union_all,
)
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.schemas import ID, LABEL, SCHEMAS, to_ddl
from cardsieve.sources.tables import read_table, table_path
from cardsieve.sources.workspace import new_scratch_path
from cardsieve.streaming.id_index import IdIndex
from cardsieve.streaming.runner import (
    catch_up,
    first_deliveries,
    maintain,
    new_payments,
    read_stream,
)

_IS_ALERT = f"{finite_or_default('iso_score')} > 0"
_HOURLY_COUNT_CONDITIONS = {
    "n_rows": "true",
    "n_alerts": _IS_ALERT,
    "n_settled": f"{_IS_ALERT} AND {HAS_LABEL}",
    "hits": f"{_IS_ALERT} AND {LABEL} = 1",
}


def stream_score_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each transaction exactly once into ``stream_scores`` with the saved model, even if late or duplicated."""
    work_dir = work_dir or new_scratch_path(spark, "stream")
    model = Ensemble.load(spark, data_dir)
    identities_df = read_table(spark, data_dir, "test_identity")
    output_columns = {
        ID: "bigint",
        **dict.fromkeys([*SCORE_COLUMNS, ENSEMBLE_SCORE], "double"),
    }
    scores_log = BatchLog(
        spark, table_path(work_dir, "stream_scores"), to_ddl(output_columns)
    )
    index = IdIndex(spark, work_dir, "stream_scores")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        transactions_df = new_payments(
            batch_df, index.enter(batch_df, batch_id), scores_log, identities_df
        )
        scores_log.write(model.score(transactions_df).select(*output_columns), batch_id)

    catch_up(
        read_stream(spark, data_dir, "test_transaction"),
        score_batch,
        work_dir,
        "stream_scores",
    )
    return scores_log.read()


def stream_identity_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the transaction and identity streams into ``joined``, handling out-of-order and arbitrarily late records.

    Spark's stream-stream outer join would delay an unmatched transaction until the watermark passes. This job writes
    it immediately and upserts it if its identity arrives later. Identity records are stored in ``identities``.
    """
    work_dir = work_dir or new_scratch_path(spark, "stream")
    tables = ("test_transaction", "test_identity")
    transaction_columns, identity_columns = (SCHEMAS[name] for name in tables)
    identities_log = BatchLog(
        spark, table_path(work_dir, "identities"), to_ddl(identity_columns)
    )
    joined_log = BatchLog(
        spark,
        table_path(work_dir, "joined"),
        to_ddl(transaction_columns | identity_columns),
    )
    index = IdIndex(spark, work_dir, "joined")

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookup = index.enter(batch_df, batch_id)
        transactions_df, identities_df = (
            batch_df.filter(F.col("source") == name).selectExpr(*SCHEMAS[name])
            for name in tables
        )
        old_identities_df = lookup.rows_of(identities_log)
        old_transactions_df = lookup.rows_of(joined_log).selectExpr(
            *transaction_columns
        )
        new_identities_df = identities_log.write(
            first_deliveries(identities_df, old_identities_df), batch_id
        )
        upserts_df = first_deliveries(transactions_df, old_transactions_df).union(
            old_transactions_df.join(new_identities_df, ID, "left_semi")
        )
        joined_log.write(
            replace_nans_with_null(
                enrich(upserts_df, old_identities_df.union(new_identities_df))
            ),
            batch_id,
        )

    stream_df = union_all(
        read_stream(spark, data_dir, name).withColumn("source", F.lit(name))
        for name in tables
    )
    catch_up(stream_df, join_batch, work_dir, "joined")
    return pack_numbered_columns(joined_log.current([ID]))


def stream_level_frequencies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update ``stream_level_counts`` and return each categorical level with its share of all transactions so far."""

    def build_level_counts(session: SparkSession) -> DataFrame:
        return count_levels(
            fill_null_levels(read_stream(session, data_dir, "train_transaction"))
        )

    work_dir = work_dir or new_scratch_path(spark, "stream")
    n_stores = spark.sparkContext.defaultParallelism
    counts_df = maintain(
        spark, build_level_counts, work_dir, "stream_level_counts", "update", n_stores
    ).current(LEVEL_KEY)
    return with_shares(counts_df, get_total_row_count(counts_df))


def stream_scaler_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update ``column_statistics`` with the missing count, mean, standard deviation and range per numeric column."""

    def build_statistics(session: SparkSession) -> DataFrame:
        return _compute_column_statistics(
            read_stream(session, data_dir, "train_transaction")
        )

    work_dir = work_dir or new_scratch_path(spark, "stream")
    return maintain(
        spark, build_statistics, work_dir, "column_statistics", "complete", n_stores=4
    ).latest()


def _compute_column_statistics(transactions_df: DataFrame) -> DataFrame:
    columns = numeric_columns(transactions_df)
    return (
        melt_nullable_values(transactions_df, columns)
        .groupBy("column_no")
        .agg(
            F.expr("count(value) AS n_values"),
            F.expr("count_if(value IS NULL) AS n_missing"),
            F.expr("avg(value) AS mean_value"),
            F.expr("if(min(value) = max(value), 0D, stddev_pop(value)) AS std_value"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
        .selectExpr(column_name(columns), "* EXCEPT (column_no)")
    )


def stream_hourly_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update ``hourly_alerts`` with isolation forest alerts and precision per event-time hour, including late data."""
    work_dir = work_dir or new_scratch_path(spark, "stream")
    flag_exprs = (
        f"if({condition}, 1L, 0L) AS {name}"
        for name, condition in _HOURLY_COUNT_CONDITIONS.items()
    )
    scored_df = read_stream(spark, data_dir, "scored_transaction")
    stream_df = scored_df.selectExpr(ID, f"{hour_start()} AS hour_start", *flag_exprs)
    counted_log = BatchLog(
        spark, table_path(work_dir, "counted_payments"), stream_df.schema
    )
    hourly_log = BatchLog(
        spark,
        table_path(work_dir, "hourly_alerts"),
        _aggregate_hourly_counts(stream_df).schema,
    )
    index = IdIndex(spark, work_dir, "hourly_alerts")

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = counted_log.write(
            first_deliveries(
                batch_df, index.enter(batch_df, batch_id).rows_of(counted_log)
            ),
            batch_id,
        )
        hourly_log.write(
            _aggregate_hourly_counts(
                union_all([hourly_log.latest(before=batch_id), new_df])
            ),
            batch_id,
        )

    catch_up(stream_df, aggregate_batch, work_dir, "hourly_alerts")
    return hourly_log.latest()


def _aggregate_hourly_counts(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _HOURLY_COUNT_CONDITIONS)
    )
    return totals_df.withColumn("alert_precision", F.try_divide("hits", "n_settled"))
