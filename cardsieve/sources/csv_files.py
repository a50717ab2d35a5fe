"""Read and write CSV files as typed DataFrames, or read them as raw lines."""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions import csv_fields
from cardsieve.functions.scores import HAS_LABEL_AND_SCORES
from cardsieve.functions.sqltext import array_of, literal, quoted
from cardsieve.sources.schemas import CSV_COLUMNS, ID, require_columns, to_snake_case
from cardsieve.sources.tables import read_table, table_path
from cardsieve.sources.workspace import exists, materialize

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": False,
}

# A delimiter that never occurs in the data, so the reader returns whole lines but still validates and skips headers.
_WHOLE_LINE_DELIMITER = "\x1c\x1d\x1e\x1f"


def _read_csv_as_strings(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read all columns as strings, with missing values as null. Mismatched headers fail rather than map by position."""
    reader = spark.read.options(**_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS)
    if multi_line:
        records_df = reader.csv(path, multiLine=True)
        names, fields = records_df.columns, map(quoted, records_df.columns)
    else:
        lines_df = reader.csv(path, sep=_WHOLE_LINE_DELIMITER, quote="")
        names = next(csv.reader(lines_df.columns), [])
        error_message = f"not {len(names)} well-formed CSV fields (set multi_line if fields hold line breaks): "
        validation_expr = f"if(size(fields) = {len(names)}, fields, raise_error({literal(error_message)} || line)) AS fields"
        split_df = lines_df.toDF("line").withColumn(
            "fields", F.expr(csv_fields.split_fields("line"))
        )
        records_df = split_df.selectExpr(validation_expr)
        fields = (f"fields[{index}]" for index in range(len(names)))
    select_exprs = (
        f"{csv_fields.missing_to_null(field)} AS {quoted(to_snake_case(name))}"
        for field, name in zip(fields, names)
    )
    return records_df.selectExpr(*select_exprs)


def _strict_cast_expr(name: str, data_type: str) -> str:
    """Build a SQL expression that casts a column, accepting infinities for doubles and raising on invalid values."""
    field = quoted(name)
    if data_type == "string":
        return field
    infinity_expr = (
        f"if({field} RLIKE r'{csv_fields.INFINITY_PATTERN}', double({field}), NULL)"
        if data_type == "double"
        else "NULL"
    )
    error_expr = f"if({field} IS NULL, NULL, raise_error({literal(f'not a {data_type} in {name}: ')} || {field}))"
    return f"coalesce({csv_fields.cast_field(field, data_type)}, {infinity_expr}, {error_expr}) AS {field}"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, converting column names to snake case.

    Without ``types``, the schema is inferred from all values in one extra pass. Malformed records are never repaired:
    invalid quoting, or a field count that differs from the header's, fails the job. ``multi_line`` allows line breaks
    in quoted fields, but each file is then read by a single task.
    """
    raw_df = _read_csv_as_strings(spark, path, multi_line)
    if types is not None:
        return require_columns(raw_df, types, path).selectExpr(
            *(_strict_cast_expr(*column) for column in types.items())
        )
    names = list(map(quoted, raw_df.columns))
    values_df = raw_df.selectExpr(
        f"posexplode_outer({array_of(names)}) AS (column_no, field)"
    )
    narrowest_type = F.expr(csv_fields.infer_field_type("field", with_infinities=True))
    inferred_types = dict(values_df.groupBy("column_no").agg(narrowest_type).collect())
    # Inference already validated every value against its column's type, so a plain cast is enough.
    data_types = (
        inferred_types.get(column_no, csv_fields.EMPTY_COLUMN_TYPE)
        for column_no in range(len(names))
    )
    return raw_df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in zip(names, data_types)
        )
    )


def read_scored_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Parse a scored CSV once into a scratch table and return the rows with a label and three finite scores.

    Raises ``ValueError`` if any of these columns is missing. Without an id column, ids are generated in read order.
    """
    raw_df = _read_csv_as_strings(spark, path, multi_line)
    if ID not in raw_df.columns:
        raw_df = raw_df.withColumn(ID, F.monotonically_increasing_id().cast("string"))
    types = CSV_COLUMNS["scored"]
    cast_exprs = (
        f"{csv_fields.cast_field(name, data_type)} AS {name}"
        for name, data_type in types.items()
    )
    return materialize(
        require_columns(raw_df, types, path).selectExpr(*cast_exprs)
    ).filter(HAS_LABEL_AND_SCORES)


def csv_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.csv"


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<name>.csv`` with one part file per task, each with a header, and return the data read back."""
    path = csv_path(folder, name)
    df.write.mode("overwrite").csv(path, **_CSV_DIALECT_OPTIONS)
    return df.sparkSession.read.csv(
        path, schema=df.schema, multiLine=True, **_CSV_DIALECT_OPTIONS
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a directory as rows of ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in multiple splits. Lines are numbered within each split and then offset by the line count
    of the preceding splits, so no file has to be processed by a single task.
    """
    split_keys = ["file_name", "split_start"]
    lines_df = materialize(
        spark.read.text(path).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS read_order",
            "value AS line_text",
        )
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("read_order").alias("last_read"))
        .selectExpr(
            *split_keys,
            "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - last_read AS shift",
        )
    )
    return lines_df.join(offsets_df, split_keys).selectExpr(
        "file_name", "read_order + shift AS line_no", "line_text"
    )


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``csv_line`` table, falling back to the lines of the files in the ``csv`` directory."""
    if exists(spark, table_path(data_dir, "csv_line")):
        return read_table(spark, data_dir, "csv_line")
    return read_lines(spark, f"{data_dir}/csv")
