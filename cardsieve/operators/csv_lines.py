"""Parsing for a DataFrame of raw CSV lines, where each file has its own header and any line may be malformed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions import csv_fields
from cardsieve.functions.sqltext import literal, literal_array, quoted
from cardsieve.operators.joins import LookupTable, join_lookups

_LINE_COLUMNS = ["file_name", "line_no", "line_text"]
_HEADER_NAMES_SQL = "split(header, ',')"
_REJECT_REASON_SQL = "CASE WHEN fields IS NULL THEN 'quoting' WHEN size(fields) > n_columns THEN 'too_many_fields' END"


class CsvLines:
    """Parses rows of ``file_name``, ``line_no`` and ``line_text``. Line 1 is the header; later non-empty lines are data.

    Headers are joined to the data lines without grouping the lines by file, so a file of any size is parsed in parallel.
    """

    def __init__(self, lines_df: DataFrame, name_prefix: str = "") -> None:
        lines_df = lines_df.filter(F.col("file_name").startswith(name_prefix))
        headers_df = lines_df.filter("line_no = 1").selectExpr(
            "file_name", "line_text AS header"
        )
        self._headers = LookupTable.measured(headers_df, ["file_name"])
        self._data = lines_df.filter("line_no > 1 AND line_text != ''").select(
            *_LINE_COLUMNS
        )

    def lacking(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per file, with the ``columns`` missing from its header as the comma-separated ``lacking``."""
        missing_expr = f"array_except({literal_array(columns)}, {_HEADER_NAMES_SQL})"
        return self._headers.table.selectExpr(
            "file_name", f"array_join({missing_expr}, ',') AS lacking"
        )

    def parsed(self, schema: Mapping[str, str], key: str | None = None) -> DataFrame:
        """Parse every data line into the columns of ``schema``, plus the first rejection ``reason``, if any.

        A column is null if its field is absent, holds a missing value or cannot be cast. All parsed columns are null
        for a malformed line. The reasons are ``quoting`` and ``too_many_fields`` for malformed lines, ``bad_id`` if the
        ``key`` column is null, and ``bad_value`` for a field that cannot be cast.
        """
        columns = {f"field_{i}": name for i, name in enumerate(schema)}
        positions = [
            f"int(array_position({_HEADER_NAMES_SQL}, {literal(name)})) - 1 AS {field}"
            for field, name in columns.items()
        ]
        raw_fields = [
            f"if(flaw IS NULL, {csv_fields.missing_to_null(f'get(fields, {f})')}, NULL) AS {f}"
            for f in columns
        ]
        casts = [
            f"{csv_fields.cast_field(field, schema[name])} AS {quoted(name)}"
            for field, name in columns.items()
        ]
        cast_failed = " OR ".join(
            f"{field} IS NOT NULL AND {quoted(name)} IS NULL"
            for field, name in columns.items()
        )
        key_is_null = f"{quoted(key)} IS NULL" if key else "false"
        reason = f"coalesce(flaw, CASE WHEN {key_is_null} THEN 'bad_id' WHEN {cast_failed} THEN 'bad_value' END) AS reason"
        # The generator blocks predicate pushdown. A pushed-down filter would reparse the line for each of its terms.
        result = f"inline(array(struct({', '.join([*_LINE_COLUMNS, *map(quoted, schema), reason])})))"
        return (
            self._fields(*positions)
            .selectExpr(*_LINE_COLUMNS, "flaw", *raw_fields)
            .selectExpr("*", *casts)
            .selectExpr(result)
        )

    def inferred_schemas(self) -> DataFrame:
        """Infer the type of each header column in each file, ignoring malformed lines."""
        cells_df = self._fields().selectExpr(
            "file_name", "posexplode(if(flaw IS NULL, padded, NULL)) AS (place, text)"
        )
        stats_df = (
            cells_df.withColumn("field", F.expr(csv_fields.missing_to_null("text")))
            .groupBy("file_name", "place")
            .agg(
                F.expr(f"{csv_fields.infer_field_type('field')} AS inferred_type"),
                F.expr("count(field) AS n_values"),
                F.expr("count_if(field IS NULL) AS n_missing"),
            )
        )
        return (
            self._headers.table.selectExpr(
                "file_name", f"posexplode({_HEADER_NAMES_SQL}) AS (place, column_name)"
            )
            .join(stats_df, ["file_name", "place"], "left")
            .fillna(
                {
                    "inferred_type": csv_fields.EMPTY_COLUMN_TYPE,
                    "n_values": 0,
                    "n_missing": 0,
                }
            )
            .selectExpr(
                "file_name",
                "place + 1 AS column_no",
                "column_name",
                "inferred_type",
                "n_values",
                "n_missing",
            )
        )

    def _fields(self, *header_exprs: str) -> DataFrame:
        """Split data lines into ``fields``, adding ``padded`` (null-padded to header length) and any error in ``flaw``."""
        header_info_df = self._headers.table.selectExpr(
            "file_name", f"size({_HEADER_NAMES_SQL}) AS n_columns", *header_exprs
        )
        padded = "concat(fields, array_repeat(string(NULL), n_columns - size(fields)))"
        return (
            join_lookups(
                self._data,
                self._headers._replace(table=header_info_df),
                spread_by="line_no",
            )
            .withColumn("fields", F.expr(csv_fields.split_fields("line_text")))
            .selectExpr("*", f"{padded} AS padded", f"{_REJECT_REASON_SQL} AS flaw")
        )
