"""Model persistence: a model directory holds one small Parquet table per fitted component.

Table sizes depend on the number of columns and on the settings, never on the number of transactions, so the tables
are safe to collect and broadcast.

Saving a complete model creates a new version in the directory, and updating settings creates a new settings version.
Readers use the latest committed version, falling back to the tables in the directory itself, so an interrupted save
leaves the model unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.scores import Weights
from cardsieve.sources.schemas import SCHEMAS, to_ddl
from cardsieve.sources.tables import (
    create_local_dataframe,
    read_table,
    table_path,
    write_table,
)
from cardsieve.sources.workspace import exists, new_version, find_latest_version


def get_model_dir(work_dir: str) -> str:
    """Return the model directory of a training run."""
    return f"{work_dir}/model"


def resolve_current_model_dir(spark: SparkSession, model_dir: str) -> str:
    """Return the directory of the latest committed model version, or ``model_dir`` if there is none."""
    return find_latest_version(spark, model_dir) or str(model_dir)


def save_model_table(
    spark: SparkSession, model_dir: str, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Overwrite a model table with a single file and return the data read back."""
    if find_latest_version(spark, model_dir):
        raise ValueError(
            f"{model_dir} holds a whole model, whose parts belong together; save {name} elsewhere"
        )
    return write_table(
        create_local_dataframe(spark, rows, to_ddl(SCHEMAS[name])).coalesce(1),
        model_dir,
        name,
    )


def load_model_table(spark: SparkSession, model_dir: str, name: str) -> pa.Table:
    """Load a model table as an Arrow table, sorted by its first column."""
    table = read_table(
        spark, resolve_current_model_dir(spark, model_dir), name
    ).toArrow()
    return table.sort_by(table.column_names[0])


def load_settings(spark: SparkSession, model_dir: str) -> dict[str, float]:
    """Load the model's numeric settings, or return an empty dict if none were saved."""
    current_dir = resolve_current_model_dir(spark, model_dir)
    settings_dir = find_latest_version(spark, f"{current_dir}/settings") or current_dir
    if not exists(spark, table_path(settings_dir, "model_setting")):
        return {}
    settings = read_table(spark, settings_dir, "model_setting").collect()
    return {name: value for name, value in settings if value is not None}


def update_settings(
    spark: SparkSession, model_dir: str, updates: Mapping[str, float]
) -> None:
    """Upsert the given settings, leaving the others unchanged."""
    current_dir = resolve_current_model_dir(spark, model_dir)
    if not (settings := load_settings(spark, current_dir)):
        save_model_table(spark, current_dir, "model_setting", updates.items())
        return
    with new_version(spark, f"{current_dir}/settings") as version_dir:
        save_model_table(
            spark, version_dir, "model_setting", {**settings, **updates}.items()
        )


def load_weights(spark: SparkSession, model_dir: str) -> Weights:
    """Load the saved ensemble weights, falling back to the defaults if any of the three is missing."""
    settings = load_settings(spark, model_dir)
    if not settings.keys() >= set(Weights._fields):
        return Weights()
    return Weights(*(settings[detector] for detector in Weights._fields))


def save_weights(spark: SparkSession, model_dir: str, weights: Weights) -> None:
    update_settings(spark, model_dir, weights._asdict())


def save_config(spark: SparkSession, model_dir: str, config: Any) -> None:
    """Save the training configuration as one row per dataclass field, with JSON-encoded values."""
    save_model_table(
        spark,
        model_dir,
        "model_config",
        [(name, json.dumps(value)) for name, value in asdict(config).items()],
    )
