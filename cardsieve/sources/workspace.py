"""Manage the directory shared by all executors and the intermediate results stored in it.

Data that is read more than once is stored there rather than cached on executors, so it survives executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/cardsieve/{prefix}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any storage backend."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` completed. An interrupted job leaves the directory but no ``_SUCCESS`` file."""
    return exists(spark, f"{path}/_SUCCESS")


def list_complete_subdirs(
    spark: SparkSession, path: str, prefix: str = ""
) -> list[str]:
    """List the names of the immediate subdirectories of ``path`` that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{path}/{prefix}*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    ]


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version in ``folder``, or ``None`` if there is none."""
    return max(
        (
            f"{folder}/{name}"
            for name in list_complete_subdirs(spark, folder, "version-")
        ),
        default=None,
    )


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path in ``folder`` and commit it only if the block exits without an error."""
    latest_path = find_latest_version(spark, folder)
    version_no = int(latest_path.split("-")[-2]) + 1 if latest_path else 1
    path = f"{folder}/version-{version_no:06}-{uuid.uuid4().hex[:8]}"
    yield path
    file_system, marker = _resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    file_system.create(marker).close()


def materialize(
    df: DataFrame,
    partition_by: str | None = None,
    compression: str | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write ``df`` to a new scratch table, which is deleted when the application exits.

    The table is read back in the ``reader`` session, which defaults to the session of ``df``.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return (reader or spark).read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint. Faster than ``materialize`` for small data, slower for large data."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
