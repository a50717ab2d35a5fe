"""Exact ranks and running totals at any scale, without a single-partition sort.

Rows are range-partitioned into roughly equal ranges using sampled split points. Per-range totals are a cheap
aggregation; a row's running total is the total of all preceding ranges plus a window sum within its own range. When
only some positions are needed, such as the top 1% cutoff, only the ranges containing them are shuffled and sorted.

Sampling affects partition balance but never the results. Range assignment is a deterministic function of the row,
so task retries produce the same output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sqltext import literal
from cardsieve.operators.joins import LookupTable, null_safe_join
from cardsieve.session import get_shuffle_partitions

# Groups up to this size are no larger than a single range, so a plain window function can rank them.
SMALL_GROUP_ROWS = 65_536

_MAX_RANGES = 32_768
_MIN_ROWS_PER_RANGE = 1_024
_SAMPLE_ROWS_PER_RANGE = 16
_RANGE_COLUMN = "range_no"


def covers(position: str) -> str:
    """Return a SQL predicate matching the entry or range that contains the row at the 1-based ``position``."""
    return f"({position} BETWEEN cum_n - n + 1 AND cum_n)"


def with_running_totals(
    totals_df: DataFrame, by: Sequence[str], order_by: str, sums: Sequence[str]
) -> DataFrame:
    """Add ``cum_x`` and ``total_x`` for each column ``x`` in ``sums``. Use only for groups known to be small."""
    window = f"PARTITION BY {', '.join(by)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING"
    return totals_df.selectExpr(
        "*",
        *(f"sum({x}) OVER ({window} AND CURRENT ROW) AS cum_{x}" for x in sums),
        *(
            f"sum({x}) OVER ({window} AND UNBOUNDED FOLLOWING) AS total_{x}"
            for x in sums
        ),
    )


class RankCutoff(NamedTuple):
    """The score and tiebreak of the last row in a top-k set."""

    score: float
    tiebreak: int

    def admits(self, score: str, tiebreak: str) -> str:
        """Return a SQL predicate matching the rows ranked at or above this cutoff."""
        threshold = literal(self.score)
        return f"({score} > {threshold} OR {score} = {threshold} AND {tiebreak} <= {literal(self.tiebreak)})"


class Ranking:
    """Ranks rows by descending ``score``, then ascending ``tiebreak``, within each ``by`` group.

    Rows with the same score and tiebreak form one *entry*. Entries are aggregated before the shuffle, so neither
    heavily duplicated rows nor frequently repeated scores cause task skew.

    Args:
        df: Input rows. Scanned up to four times, so materialize it first if it is expensive to compute.
        score: A non-null numeric column whose values are exactly representable as doubles.
        tiebreak: An integer column, or ``None`` to combine equal scores into one entry.
        by: Grouping columns. There is no limit on the number or size of the groups.
        sums: SQL expressions to sum, keyed by output name. ``n`` is the row count unless overridden with a weight.
        carry: Pass-through columns, which must be constant within an entry.
    """

    def __init__(
        self,
        df: DataFrame,
        score: str,
        tiebreak: str | None = None,
        by: Sequence[str] = (),
        sums: Mapping[str, str] | None = None,
        carry: Sequence[str] = (),
    ) -> None:
        sums = {"n": "1", **(sums or {})}
        self._score = score
        self._tiebreak = tiebreak
        self.by = list(by)
        self._sums = list(sums)
        self._entry_key = [*by, score, *filter(None, [tiebreak]), *carry]
        self._order = f"{score} DESC, {tiebreak}" if tiebreak else f"{score} DESC"
        self._rows = df.selectExpr(
            *self._entry_key,
            *(f"bigint({sql}) AS {name}" for name, sql in sums.items()),
        )

    def entries(
        self, where: str | None = None, n_cuts: int = 1, largest_group: float = math.inf
    ) -> DataFrame:
        """Return the entries with three columns per sum ``x``: ``x``, ``cum_x`` (inclusive) and ``total_x``.

        Args:
            where: A predicate on ``n``, ``cum_n``, ``total_n`` and the grouping columns, such as ``covers("10")``.
                It also prunes the ranges to sort, so it must match a range whenever it matches an entry in it.
            n_cuts: Approximate number of positions that ``where`` matches. Higher values produce narrower ranges.
            largest_group: Estimated row count of the largest group, if known. A small value skips counting the rows.
        """
        n_rows = (
            largest_group if largest_group <= SMALL_GROUP_ROWS else self._rows.count()
        )
        if self.by and n_rows <= SMALL_GROUP_ROWS:
            totals_df = self._total(self._rows.repartition(*self.by), self._entry_key)
            entries_df = with_running_totals(
                totals_df, self.by, self._order, self._sums
            )
        else:
            entries_df = self._entries_by_range(
                self._with_ranges(int(n_rows), n_cuts), where
            )
        return entries_df.filter(where) if where else entries_df

    def edges(self, position: str) -> dict[tuple, RankCutoff]:
        """Return the cutoff at ``position`` for each group that has one. Collects to the driver, so keep groups few."""
        return {
            tuple(entry[column] for column in self.by): RankCutoff(
                entry[self._score], entry[self._tiebreak]
            )
            for entry in self.entries(covers(position)).collect()
        }

    def _total(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return df.groupBy(*key).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in self._sums)
        )

    def _entries_by_range(self, bucketed_df: DataFrame, where: str | None) -> DataFrame:
        range_key = [_RANGE_COLUMN, *self.by]
        offsets_df = self._range_offsets(bucketed_df, where or "true")
        if where:
            bucketed_df = null_safe_join(
                bucketed_df, offsets_df, range_key, "left_semi"
            )
        window = f"PARTITION BY {', '.join(range_key)} ORDER BY {self._order} ROWS UNBOUNDED PRECEDING"
        entries_df = self._total(bucketed_df, [*self._entry_key, _RANGE_COLUMN])
        entries_df = entries_df.selectExpr(
            "*", *(f"sum({x}) OVER ({window}) AS within_{x}" for x in self._sums)
        )
        return null_safe_join(entries_df, offsets_df, range_key).selectExpr(
            *self._entry_key,
            *self._sums,
            *(f"before_{x} + within_{x} AS cum_{x}" for x in self._sums),
            *(f"total_{x}" for x in self._sums),
        )

    def _range_offsets(self, bucketed_df: DataFrame, where: str) -> DataFrame:
        """For each group's ranges matching ``where``, compute the sums over preceding ranges and the whole group."""
        totals_df = self._total(bucketed_df, [*self.by, _RANGE_COLUMN])
        columns = [*self.by, _RANGE_COLUMN]
        columns += [
            sql
            for x in self._sums
            for sql in (f"cum_{x} - {x} AS before_{x}", f"total_{x}")
        ]
        if self.by:
            offsets_df = (
                with_running_totals(totals_df, self.by, _RANGE_COLUMN, self._sums)
                .filter(where)
                .selectExpr(*columns)
            )
            return LookupTable.measured(offsets_df, [*self.by, _RANGE_COLUMN]).hinted()

        # Safe to collect: a single group has at most a small multiple of _MAX_RANGES totals.
        arrow_totals = totals_df.toArrow().sort_by(_RANGE_COLUMN)
        arrays = {
            name: arrow_totals[name].to_numpy() for name in arrow_totals.column_names
        }
        for x in self._sums:
            arrays |= {
                f"cum_{x}": arrays[x].cumsum(),
                f"total_{x}": np.full_like(arrays[x], arrays[x].sum()),
            }
        cumulative_df = bucketed_df.sparkSession.createDataFrame(pa.table(arrays))
        return F.broadcast(cumulative_df.filter(where).selectExpr(*columns))

    def _with_ranges(self, n_rows: int, n_cuts: int) -> DataFrame:
        """Add a range number that is non-decreasing in sort order. Range count and size both grow with ``n_rows``."""
        sort_key = f"0D - {self._score}"
        tiebreak = f"double({self._tiebreak or 0})"
        n_ranges = min(
            _MAX_RANGES,
            8 + min(math.isqrt(n_rows * n_cuts) // 16, n_rows // _MIN_ROWS_PER_RANGE),
        )
        sample_rate = min(1.0, n_ranges * _SAMPLE_ROWS_PER_RANGE / max(1, n_rows))
        sample = (
            self._rows.selectExpr(f"{sort_key} AS key", f"{tiebreak} AS tiebreak")
            .sample(sample_rate, seed=0)
            .toArrow()
        )
        sample = sample.sort_by([("key", "ascending"), ("tiebreak", "ascending")])
        keys, tiebreaks = (
            column.to_numpy()[::_SAMPLE_ROWS_PER_RANGE] for column in sample.columns
        )
        keys, tiebreaks = keys[np.isfinite(keys)], tiebreaks[np.isfinite(keys)]

        hot_keys = np.unique(keys[1:][keys[1:] == keys[:-1]])
        if not (self._tiebreak and hot_keys.size):
            return bucketize(self._rows, sort_key, keys, _RANGE_COLUMN)

        # A hot key (a score spanning several split points) gets its own bucket, subdivided by the tiebreak. The two
        # bucket numbers are combined into a composite code that preserves the sort order.
        is_hot = np.isin(keys, hot_keys)
        key_edges = np.union1d(keys, np.nextafter(hot_keys, np.inf))
        tie_edges = np.unique(tiebreaks[is_hot])
        stride = len(tie_edges) + 1
        df = bucketize(self._rows, sort_key, key_edges, "key_bucket")
        df = bucketize(df, tiebreak, tie_edges, "tie_bucket")
        code_expr = f"key_bucket * {stride}D + if({sort_key} IN ({', '.join(map(literal, hot_keys))}), tie_bucket, 0)"
        if hot_keys.size * stride <= 2 * n_ranges:
            return df.selectExpr("*", f"bigint({code_expr}) AS {_RANGE_COLUMN}")

        # Many hot keys yield too many codes to use as ranges, so bucket them again at the split points' own codes.
        code_edges = key_edges.searchsorted(
            keys, "right"
        ) * stride + is_hot * tie_edges.searchsorted(tiebreaks, "right")
        return bucketize(df, code_expr, code_edges, _RANGE_COLUMN)


def bucketize(df: DataFrame, value: str, edges: np.ndarray, name: str) -> DataFrame:
    """Add the bucket index as column ``name``: the number of distinct edges less than or equal to ``value``."""
    splits = np.union1d(edges if edges.size else [0.0], [-np.inf, np.inf]).tolist()
    bucketizer = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_bucket", handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(df.selectExpr("*", f"{value} AS _value"))
    return bucketed_df.selectExpr(*df.columns, f"bigint(_bucket) AS {name}")


def explode_ranked_entries(
    entries_df: DataFrame, run_length: int = 100_000
) -> DataFrame:
    """Explode entries back into individual rows, each with its own ``rank_no``.

    To avoid skew, large entries are split into runs of up to ``run_length`` rows and repartitioned before exploding.
    """
    runs_df = entries_df.selectExpr(
        "*", f"explode(sequence(cum_n - n + 1, cum_n, {run_length})) AS run_start"
    )
    rank_expr = f"explode(sequence(run_start, least(run_start + {run_length - 1}, cum_n))) AS rank_no"
    n_partitions = get_shuffle_partitions(entries_df.sparkSession)
    return (
        runs_df.repartition(n_partitions, "run_start")
        .selectExpr("*", rank_expr)
        .drop("run_start")
    )
