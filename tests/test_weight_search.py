import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from cardsieve.functions.scores import Weights
from cardsieve.sources.model_store import (
    load_settings,
    load_weights,
    save_weights,
    update_settings,
)

SCORE_COLUMNS = ["iso_score", "ae_score", "gmm_score"]


def make_scored_rows(n_rows):
    rng = np.random.default_rng(n_rows)
    labels = (rng.random(n_rows) < 0.2).astype(int)
    pdf = pd.DataFrame(
        (rng.normal(size=(n_rows, 3)) + labels[:, None]) * [1, 0.1, 30],
        columns=SCORE_COLUMNS,
    )
    return pdf.assign(transaction_id=rng.permutation(n_rows) + 2**62, is_fraud=labels)


def with_tie_at_cutoff(pdf):
    pdf.loc[::3, SCORE_COLUMNS] = [2.5, 0.25, 75.0]
    return pdf


def with_duplicates_at_cutoff(pdf):
    pdf.loc[0, SCORE_COLUMNS] = [2.5, 0.25, 75.0]
    return pd.concat([pdf, pdf.loc[[0] * (len(pdf) // 2)]], ignore_index=True)


def with_extreme_and_constant_scores(pdf):
    pdf.loc[::7, "gmm_score"] = 1e300
    return pdf.assign(ae_score=0.0)


def to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def hits_by_grid_point(precision_rows):
    return {(row.iso_step, row.ae_step): row.hits for row in precision_rows}


def test_load_weights_falls_back_to_defaults_and_save_preserves_other_settings(
    spark, tmp_path
):
    assert load_weights(spark, tmp_path) == Weights(0.4, 0.3, 0.3)
    update_settings(spark, tmp_path, {"iso": 1.0, "forest_offset": -0.5})
    assert load_weights(spark, tmp_path) == Weights(0.4, 0.3, 0.3)
    save_weights(spark, tmp_path, Weights(0.5, 0.5, 0.0))
    assert load_settings(spark, tmp_path) == {
        "iso": 0.5,
        "ae": 0.5,
        "gmm": 0.0,
        "forest_offset": -0.5,
    }
