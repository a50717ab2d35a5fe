"""Test data builders and configuration shared across test modules."""

import numpy as np
import pyarrow as pa

from cardsieve.config import TrainingConfig

FAST_TRAINING_OVERRIDES = {
    "n_components": 12,
    "grid_step": 0.25,
    "forest": {"n_trees": 20},
    "mixture": {"n_clusters": 3},
    "autoencoder": {
        "hidden_widths": [16],
        "latent_width": 4,
        "batch_size": 128,
        "max_epochs": 2,
    },
}
FAST_TRAINING_CONFIG = TrainingConfig().with_changes(FAST_TRAINING_OVERRIDES)


def make_vector_df(spark, matrix):
    """Create a DataFrame with one vector per matrix row, using the row index as the ID."""
    return spark.createDataFrame(
        pa.table({"transaction_id": np.arange(len(matrix)), "vector": list(matrix)})
    )


def make_blobs_with_outliers(n_rows, n_outliers=5):
    """Generate two Gaussian clusters in four dimensions. The first ``n_outliers`` rows are far from both."""
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(n_rows, 4)) + rng.choice(
        [-4, 4], size=(n_rows, 1), p=[0.3, 0.7]
    )
    matrix[:n_outliers] = rng.normal(size=(n_outliers, 4)) + [12, -12, 12, -12]
    return matrix


def get_physical_plan(df, capsys, mode="simple"):
    """Return the DataFrame's physical plan as a string."""
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out
