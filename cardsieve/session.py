"""Helpers for configuring Spark sessions and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_WIDE_ROW_DEFAULTS = {
    "spark.sql.codegen.maxFields": "30",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Disable whole-stage code generation for wide rows, keeping any values already set on the session.

    Whole-stage codegen produces methods too long, or with too many parameters, for the JVM to optimise: on a million
    transactions, feature engineering and deduplication take four to eight times as long. Results are unaffected.
    Only the session's owner, such as the CLI, should call this; jobs never modify the caller's configuration.
    """
    for key, value in _WIDE_ROW_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_wide_row_session(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if the ``tune_for_wide_rows`` options are already set, otherwise a tuned copy of it."""
    missing_conf = {
        key: value
        for key, value in _WIDE_ROW_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    return with_settings(spark, missing_conf) if missing_conf else spark


def with_scan_parallelism(spark: SparkSession, per_core: int) -> SparkSession:
    """Return a session copy that splits scans into at least ``per_core`` tasks per core, if files are large enough."""
    n_tasks = per_core * spark.sparkContext.defaultParallelism
    return with_settings(spark, {"spark.sql.files.minPartitionNum": str(n_tasks)})


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def with_shuffle_partitions(spark: SparkSession, n_partitions: int) -> SparkSession:
    return with_settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)})


def with_settings(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Return a new session with the configuration of ``spark`` plus ``overrides``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | overrides).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
