"""Exact medians and percentiles.

Spark's built-in ``median`` and ``percentile`` collect every distinct value of a column in a single task. These
functions use a distributed ranking to find the one or two values they need instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numbers import (
    to_exact_fraction,
    finite_or_default,
    floor_share,
)
from cardsieve.functions.sqltext import literal_array
from cardsieve.operators.ranking import SMALL_GROUP_ROWS, Ranking, covers
from cardsieve.operators.reshape import Table, column_groups, melt_finite_values
from cardsieve.sources.workspace import materialize

_SAMPLE_RATE = 0.01
_MAX_SAMPLE_ROWS = 8_000_000
_SKETCH_ACCURACY = 10_000
_HALF_WIDTHS = [0.25 * 0.7**step for step in reversed(range(16))]


class Median(NamedTuple):
    """The count of finite values and the two middle values, which are equal when the count is odd."""

    n_values: int = 0
    low: float | None = None
    high: float | None = None

    @property
    def value(self) -> float | None:
        return (
            float((Fraction(self.low) + Fraction(self.high)) / 2)
            if self.n_values
            else None
        )


class Bracket(NamedTuple):
    """An open interval expected to contain a column's middle values, with the estimated number of values in it."""

    floor: float = -math.inf
    ceiling: float = math.inf
    n_inside: float = math.inf


def _find_interpolation_bounds(
    ranking: Ranking, quantile: Fraction, largest_group: float = math.inf
) -> DataFrame:
    """Find each group's ``low`` and ``high`` values around the 0-based ascending position ``quantile * (n - 1)``."""
    remainder = f"(total_n - 1) * {quantile.numerator} % {quantile.denominator}"
    low_rank = f"total_n - {floor_share('total_n - 1', quantile)}"
    high_rank = f"{low_rank} - least({remainder}, 1)"
    entries_df = ranking.entries(
        f"{covers(low_rank)} OR {covers(high_rank)}", largest_group=largest_group
    )
    return entries_df.groupBy(*ranking.by).agg(
        F.expr("coalesce(max(total_n), 0) AS n_values"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr(f"max({remainder}) / {quantile.denominator} AS toward_high"),
        F.expr("min(cum_n) AS n_from_high"),
        F.expr("min(cum_n - n) AS n_above_high"),
    )


def percentile(
    df: DataFrame, quantile: float | Fraction, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the linearly interpolated percentile of the ``value`` column per group. Values must be finite.

    Returns the grouping columns, ``n_values``, ``threshold`` and ``n_above``, the count of values strictly above it.
    """
    interpolated = finite_or_default(
        "low + (high - low) * toward_high",
        "low * (1 - toward_high) + high * toward_high",
    )
    return (
        _find_interpolation_bounds(
            Ranking(df, "value", by=by), to_exact_fraction(quantile)
        )
        .withColumn("threshold", F.expr(interpolated))
        .selectExpr(
            *by,
            "n_values",
            "threshold",
            "if(threshold < high, n_from_high, n_above_high) AS n_above",
        )
    )


def exact_medians(table: Table, columns: Sequence[str]) -> dict[str, Median]:
    """Compute the median and count of each column's finite values, averaging the middle two for an even count.

    Each median is first bracketed using a sample, and the full pass clamps values outside the bracket to its two
    bounds. This keeps the shuffle small regardless of cardinality. If a median falls outside its bracket, the column
    is recomputed without one, so sampling never affects the result.
    """
    if not columns:
        return {}
    medians = medians_within_brackets(table, _median_brackets(table, columns))
    if retry_brackets := {name: Bracket() for name in columns if name not in medians}:
        medians |= medians_within_brackets(table, retry_brackets)
    return {name: medians[name] for name in columns}


def _median_brackets(table: Table, columns: Sequence[str]) -> dict[str, Bracket]:
    """Estimate brackets extending five standard errors on either side of the medians of a size-limited sample."""
    n_rows = column_groups(table)[0].count()
    if n_rows <= SMALL_GROUP_ROWS:
        return dict.fromkeys(columns, Bracket(n_inside=n_rows))
    sample_rate = min(_SAMPLE_RATE, _MAX_SAMPLE_ROWS / n_rows)
    sample_df = melt_finite_values(
        [df.sample(sample_rate, seed=0) for df in column_groups(table)], columns
    )
    probabilities = literal_array(
        0.5 + sign * half_width for half_width in _HALF_WIDTHS for sign in (-1, 1)
    )
    bounds_expr = F.expr(
        f"percentile_approx(value, {probabilities}, {_SKETCH_ACCURACY})"
    )
    brackets = dict.fromkeys(columns, Bracket(n_inside=1 / sample_rate))
    for column_no, n_sampled, bounds in (
        sample_df.groupBy("column_no").agg(F.count("*"), bounds_expr).collect()
    ):
        brackets[columns[column_no]] = _narrowest_bracket(
            bounds, n_sampled, n_sampled / sample_rate
        )
    return brackets


def _narrowest_bracket(
    bounds: Sequence[float], n_sampled: int, n_values: float
) -> Bracket:
    for half_width, low, high in zip(_HALF_WIDTHS, bounds[::2], bounds[1::2]):
        if half_width >= 2.5 / math.sqrt(n_sampled) + 1 / _SKETCH_ACCURACY:
            return Bracket(
                math.nextafter(low, -math.inf),
                math.nextafter(high, math.inf),
                2 * half_width * n_values,
            )
    return Bracket(n_inside=n_values)


def medians_within_brackets(
    table: Table, brackets: Mapping[str, Bracket]
) -> dict[str, Median]:
    """Compute each column's exact median, omitting columns whose middle values are not inside their bracket."""
    columns = list(brackets)
    floors, ceilings, sizes = zip(*brackets.values())
    clamped = f"least(greatest(value, {literal_array(floors)}[column_no]), {literal_array(ceilings)}[column_no])"
    counts_df = (
        melt_finite_values(table, columns)
        .groupBy("column_no", F.expr(f"{clamped} AS value"))
        .count()
    )
    candidates = medians_from_counts(
        counts_df if max(sizes) <= SMALL_GROUP_ROWS else materialize(counts_df),
        max(sizes),
    )
    medians = dict.fromkeys(columns, Median())
    for column_no, median in candidates.items():
        if floors[column_no] < median.low and median.high < ceilings[column_no]:
            medians[columns[column_no]] = median
        else:
            del medians[columns[column_no]]
    return medians


def medians_from_counts(
    counts_df: DataFrame, max_rows_per_column: float = math.inf
) -> dict[int, Median]:
    """Compute the median per ``column_no`` from a frequency table with the ``count`` of each finite ``value``."""
    ranking = Ranking(counts_df, "value", by=["column_no"], sums={"n": "count"})
    median_rows = _find_interpolation_bounds(
        ranking, Fraction(1, 2), max_rows_per_column
    ).collect()
    return {
        row.column_no: Median(row.n_values, row.low, row.high) for row in median_rows
    }
