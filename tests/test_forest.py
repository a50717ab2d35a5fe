import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from cardsieve.config import ForestConfig
from tests.building import make_blobs_with_outliers, make_vector_df

CONFIG = ForestConfig(n_trees=40, feature_share=1.0)


@pytest.fixture(scope="module")
def rows(spark):
    return make_vector_df(spark, make_blobs_with_outliers(2001))


def test_config_rejects_sample_size_too_large_for_one_task():
    with pytest.raises(ValueError, match="sample_size"):
        ForestConfig(sample_size=100_000)
