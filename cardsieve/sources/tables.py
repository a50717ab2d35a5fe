"""Read and write Parquet tables, each stored in a directory as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.session import with_scan_parallelism, with_settings
from cardsieve.sources.schemas import ID, SCHEMAS, TIME_OFFSET, to_ddl, to_snake_case

# Spark targets one task per core but often creates a few more, which run as stragglers while the other cores idle.
# Tasks read whole row groups, so smaller tasks require smaller row groups.
_SMALL_TASKS_PER_CORE = 8
_SMALL_ROW_GROUP_ROWS = 65_536

# The Parquet writer updates a dictionary and statistics for every value. Compressed plain encoding is faster and gives
# files of about the same size. The id and time columns keep their min/max statistics for predicate pushdown.
_PLAIN_ENCODING_CODEC = "zstd"
_PLAIN_ENCODING_OPTIONS = {
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    f"parquet.column.statistics.enabled#{ID}": "true",
    f"parquet.column.statistics.enabled#{TIME_OFFSET}": "true",
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table with its stored schema, converting column names to snake case."""
    df = spark.read.parquet(path)
    names = [to_snake_case(name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """Return a session copy that splits scans into small tasks, to avoid stragglers in expensive per-row work."""
    return with_scan_parallelism(spark, _SMALL_TASKS_PER_CORE)


def with_matrix_write_settings(spark: SparkSession) -> SparkSession:
    """Return a session copy tuned for writing long numeric arrays quickly, using plain encoding.

    The legacy Parquet format stores an array of non-nullable elements as one repeated field, with no group per element.
    """
    format_conf = {
        "spark.sql.parquet.writeLegacyFormat": "true",
        "spark.sql.parquet.compression.codec": _PLAIN_ENCODING_CODEC,
    }
    return with_settings(spark, _PLAIN_ENCODING_OPTIONS | format_conf)


def write_table(
    rows: DataFrame, folder: str, name: str, small_tasks: bool = False
) -> DataFrame:
    """Overwrite a table and return the data read back.

    With ``small_tasks``, it is written in small row groups and read back in a ``with_small_tasks`` session. Numeric
    columns then use plain encoding; string columns keep dictionary encoding, which is faster to read.
    """
    path = table_path(folder, name)
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite")
    if small_tasks:
        spark = with_small_tasks(spark)
        writer = writer.option("parquet.block.row.count.limit", _SMALL_ROW_GROUP_ROWS)
        dictionary_options = {
            f"parquet.enable.dictionary#{column}": True
            for column, data_type in rows.dtypes
            if data_type == "string"
        }
        writer = writer.options(
            compression=_PLAIN_ENCODING_CODEC,
            **_PLAIN_ENCODING_OPTIONS,
            **dictionary_options,
        )
    writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side fitted values, whose count never depends on the number of transactions.

    The data is transferred via Arrow, so NumPy values are accepted and reading it starts no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    column_values = [list(column) for column in zip(*rows)] or [
        [] for _ in spark_schema
    ]
    return spark.createDataFrame(
        pa.table(column_values, schema=to_arrow_schema(spark_schema)), spark_schema
    )


def ensure_parallelism(df: DataFrame, *keys: Column) -> DataFrame:
    """Repartition a scan across all cores if its files yield too few splits. Call before expensive per-row work.

    A table with enough files or row groups, as any large table has, is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > n_cores:
        return df
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().take(n_cores)
    return (
        df
        if 2 * len(non_empty_partitions) > n_cores
        else df.repartition(n_cores, *keys)
    )
