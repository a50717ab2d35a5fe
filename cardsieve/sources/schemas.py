"""Column name constants and the declared schemas of the stored tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

ID = "transaction_id"
LABEL = "is_fraud"
TIME_OFFSET = "transaction_dt"


def _numbered(pattern: str, first: int, last: int) -> tuple[str, ...]:
    return tuple(pattern.format(number) for number in range(first, last + 1))


# Groups of numbered columns, keyed by the array column they are packed into in reports.
COLUMN_FAMILIES = {
    "c_values": _numbered("c{}", 1, 10),
    "d_values": _numbered("d{}", 1, 8),
    "v_values": _numbered("v{}", 1, 36),
    "id_values": _numbered("id_{:02}", 1, 8),
    "m_freqs": _numbered("m{}_freq", 1, 6),
}

# Numeric columns that hold categorical codes rather than quantities.
CODE_COLUMNS = ("card1", "card2", "card3", "card5", "addr1", "addr2")

_TRANSACTION_TYPES = {
    TIME_OFFSET: "bigint",
    "transaction_amt": "double",
    "product_cd": "string",
    "card1": "bigint",
    "card2": "double",
    "card3": "double",
    "card4": "string",
    "card5": "double",
    "card6": "string",
    **dict.fromkeys(("addr1", "addr2", "dist1", "dist2"), "double"),
    **dict.fromkeys(("p_emaildomain", "r_emaildomain"), "string"),
    **dict.fromkeys(
        COLUMN_FAMILIES["c_values"] + COLUMN_FAMILIES["d_values"], "double"
    ),
    **dict.fromkeys(_numbered("m{}", 1, 6), "string"),
    **dict.fromkeys(COLUMN_FAMILIES["v_values"], "double"),
}
_IDENTITY_TYPES = {
    ID: "bigint",
    **dict.fromkeys(COLUMN_FAMILIES["id_values"], "double"),
    **dict.fromkeys(
        (*_numbered("id_{:02}", 9, 14), "device_type", "device_info"), "string"
    ),
}

SCHEMAS: dict[str, dict[str, str]] = {
    "train_transaction": {ID: "bigint", LABEL: "bigint", **_TRANSACTION_TYPES},
    "train_identity": _IDENTITY_TYPES,
    "test_transaction": {ID: "bigint", **_TRANSACTION_TYPES},
    "test_identity": _IDENTITY_TYPES,
    "scored_transaction": {
        ID: "bigint",
        LABEL: "bigint",
        TIME_OFFSET: "bigint",
        "transaction_amt": "double",
        "product_cd": "string",
        "card1": "bigint",
        **dict.fromkeys(("iso_score", "gmm_score", "ae_score"), "double"),
    },
    "csv_line": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "model_feature": {
        "feature_no": "int",
        "feature_name": "string",
        **dict.fromkeys(
            ("fill_value", "mean_value", "std_value", "z_min", "z_max"), "double"
        ),
        "loadings": "array<double>",
        "is_narrowed": "boolean",
    },
    "model_level": {
        "level_no": "int",
        **dict.fromkeys(("column_name", "level_text"), "string"),
        "level_share": "double",
        "missing_level": "string",
    },
    "model_tree": {
        "tree_no": "int",
        "split_component": "array<int>",
        "split_threshold": "array<double>",
        **dict.fromkeys(("left_child", "right_child", "sample_count"), "array<int>"),
    },
    "model_mixture": {
        "cluster_no": "int",
        "mix_weight": "double",
        **dict.fromkeys(("means", "variances"), "array<double>"),
    },
    "model_layer": {
        "layer_no": "int",
        "weights": "array<array<double>>",
        **dict.fromkeys(
            ("bias", "norm_mean", "norm_var", "norm_gain", "norm_shift"),
            "array<double>",
        ),
    },
    "model_setting": {"setting_name": "string", "setting_value": "double"},
    "model_median": {"column_name": "string", "fill_value": "double"},
    "model_scaler": {
        "feature_no": "int",
        "feature_name": "string",
        **dict.fromkeys(
            ("mean_value", "std_value", "min_value", "max_value"), "double"
        ),
    },
    "model_config": {"option_name": "string", "option_value": "string"},
}

# Columns provided by each type of landing CSV file. The file name prefix identifies the type.
CSV_COLUMNS = {
    "transaction": {
        ID: "bigint",
        LABEL: "bigint",
        **{
            name: _TRANSACTION_TYPES[name]
            for name in (
                TIME_OFFSET,
                "transaction_amt",
                "product_cd",
                "card1",
                "card4",
                "addr1",
                "p_emaildomain",
            )
        },
    },
    "identity": {
        name: _IDENTITY_TYPES[name]
        for name in (ID, "id_01", "device_type", "device_info")
    },
    "scored": {
        ID: "bigint",
        LABEL: "bigint",
        **dict.fromkeys(("iso_score", "ae_score", "gmm_score"), "double"),
    },
}


def to_snake_case(name: str) -> str:
    """Convert a column name to snake case, e.g. ``DeviceType`` to ``device_type`` and ``id-01`` to ``id_01``."""
    return re.sub(r"\W+", "_", re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name)).lower()


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing the required columns that are missing."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}"
        )
    return df
