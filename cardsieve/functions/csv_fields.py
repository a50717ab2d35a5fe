"""SQL expressions that parse the lines and fields of incoming CSV files.

Fields are comma-separated. A field either contains no quotes or commas, or is fully enclosed in double quotes with
inner quotes doubled. Spark's CSV reader repairs malformed lines; these expressions detect them instead.
"""

from __future__ import annotations

from cardsieve.functions.numbers import finite_or_default
from cardsieve.functions.sqltext import literal

# Field values that are treated as missing.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
EMPTY_COLUMN_TYPE = "double"

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INFINITY_PATTERN = r"(?i)\A *[+-]?inf(inity)? *\z"

# Matches decimals too short to overflow, so their type can be inferred without parsing them.
_SHORT_DECIMAL_PATTERN = r"\A-?[0-9]{1,18}+\.[0-9]*+\z"


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    unquoted = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_LINE_PATTERN}'
            THEN transform(regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),'), f -> {unquoted})
    END"""


def missing_to_null(field: str) -> str:
    """Replace missing-value markers with null."""
    return f"if({field} IN ({', '.join(map(literal, MISSING_MARKERS))}), NULL, {field})"


def cast_field(field: str, data_type: str) -> str:
    """Cast a field to ``bigint``, ``double`` or ``string``. Invalid values become null; strings are never trimmed."""
    if data_type == "bigint":
        return f"if({field} RLIKE r'{_INTEGER_PATTERN}', try_cast({field} AS BIGINT), NULL)"
    if data_type == "double":
        return f"if({field} RLIKE r'{_NUMBER_PATTERN}', {finite_or_default(f'try_cast({field} AS DOUBLE)')}, NULL)"
    if data_type == "string":
        return field
    raise ValueError(f"a CSV column is bigint, double or string, not {data_type}")


def infer_field_type(field: str, with_infinities: bool = False) -> str:
    """Return an aggregate expression that infers the narrowest type fitting all values of the field.

    Integer columns with nulls and all-null columns are inferred as ``double`` to allow median imputation. Infinities
    are treated as ``string``, or as ``double`` if ``with_infinities`` is set.
    """
    is_infinity = f"{field} RLIKE r'{INFINITY_PATTERN}'" if with_infinities else "false"
    type_index = f"""CASE
        WHEN {field} IS NULL OR {field} RLIKE r'{_SHORT_DECIMAL_PATTERN}' THEN 1
        WHEN {cast_field(field, "bigint")} IS NOT NULL THEN 0
        WHEN {cast_field(field, "double")} IS NOT NULL OR {is_infinity} THEN 1
        ELSE 2
    END"""
    return f"array('bigint', 'double', 'string')[max({type_index})]"
