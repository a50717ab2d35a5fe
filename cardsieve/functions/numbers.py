"""Helpers for missing numeric values and exact fractions. A number is missing if it is null, NaN or infinite."""

from __future__ import annotations

from fractions import Fraction


def is_finite(number: str) -> str:
    """Return a predicate for finite numbers. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs(double({number})) < double('inf'))"


def finite_or_default(number: str, default: str = "NULL") -> str:
    return f"if({is_finite(number)}, {number}, {default})"


def nan_to_null(number: str) -> str:
    return f"if(isnan({number}), NULL, {number})"


def to_exact_fraction(ratio: float | Fraction) -> Fraction:
    """Convert a ratio to the exact fraction it was written as. In floating point, 0.29 * 100 is not exactly 29."""
    return Fraction(str(ratio))


def floor_share(count: str, ratio: float | Fraction) -> str:
    """Return SQL for ``floor(count * ratio)`` using integer arithmetic."""
    fraction = to_exact_fraction(ratio)
    return f"(({count}) * {fraction.numerator} div {fraction.denominator})"


def top_k_size(count: str, ratio: float | Fraction) -> str:
    """Return SQL for the number of rows in the top ``ratio`` of ``count`` rows, rounded down with a minimum of 1."""
    return f"greatest(1L, {floor_share(count, ratio)})"
