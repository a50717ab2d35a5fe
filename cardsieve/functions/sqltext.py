"""Helpers for rendering identifiers and literals as Spark SQL.

Expressions over wide tables are built as SQL strings: a hundred of them reach the JVM in one ``selectExpr`` call,
which is about ten times faster than building each from Column objects.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

Scalar = str | int | float | None

_PLAIN_TEXT_PATTERN = re.compile(r"[A-Za-z0-9_ ./-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Render a value as a SQL literal that round-trips exactly.

    Strings from the data may contain quotes, backslashes or ``${...}``, so anything but plain text is hex-encoded.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, int):
        return f"({value})"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable[Scalar]) -> str:
    return array_of(map(literal, values))


def map_values(
    expression: str, mapping: Mapping[Scalar, Scalar], default: Scalar
) -> str:
    """Build a CASE expression from a small mapping. The lookup is linear, so list common keys first."""
    if not mapping:
        return literal(default)
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {cases} ELSE {literal(default)} END"
