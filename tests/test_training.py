import json
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_array_equal

from cardsieve import cli
from tests import brute_force


def test_clean_and_run_commands_write_output_tables(spark, small_dir, tmp_path):
    dir_args = ["--data", small_dir, "--work", str(tmp_path)]
    cli.main(["clean", *dir_args, "--split", "test"])
    cli.main(["run", "best_ensemble_weights", *dir_args])
    assert brute_force.table(tmp_path, "cleaned_test").transaction_id.dtype == np.int64
    best_weights = brute_force.table(tmp_path / "results", "best_ensemble_weights")
    assert (
        dict(brute_force.table(tmp_path / "model", "model_setting").values)["ae"]
        == best_weights.w_ae[0]
    )


def stop(*_):
    raise OSError("stopped by the test")
