import logging
import math

import numpy as np
import pytest

from cardsieve.functions.calendar import hour_start, week_start, with_time_features
from cardsieve.functions.sqltext import literal
from cardsieve.operators import quantiles
from cardsieve.operators.cleaning import MedianImputer, clean, downcast_integers
from cardsieve.operators.quantiles import Bracket, exact_medians, percentile
from tests.awkward_tables import EDGE_CASE_STRINGS


def test_medians_ignore_null_and_non_finite_values_and_do_not_overflow(spark):
    columns = {
        "odd": [1.0, 2.0, 9.0, math.nan, math.inf, None],
        "even": [1.0, 2.0, 4.0, 9.0, -math.inf, None],
        "empty": [None, math.nan, None, None, None, None],
        "huge": [1.7e308] * 3 + [1.5e308] * 3,
    }
    df = spark.createDataFrame(
        zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    medians = {
        name: (median.n_values, median.value)
        for name, median in exact_medians(df, df.columns).items()
    }
    assert medians == {
        "odd": (3, 2.0),
        "even": (4, 3.0),
        "empty": (0, None),
        "huge": (6, 1.6e308),
    }


def test_medians_are_exact_for_high_cardinality_columns(spark):
    df = spark.range(4_000_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS lumpy")
    ids = np.arange(4_000_000)
    medians = exact_medians(df, ["id", "lumpy"])
    assert [median.value for median in medians.values()] == [
        np.median(ids),
        np.median(np.where(ids % 3, ids, -1)),
    ]


@pytest.mark.parametrize(
    "bracket", [Bracket(70, 80), Bracket(10, 20), Bracket(49, 60), Bracket(40, 50)]
)
def test_median_is_exact_when_estimated_bracket_is_wrong(spark, monkeypatch, bracket):
    monkeypatch.setattr(
        quantiles, "_median_brackets", lambda df, columns: {"id": bracket}
    )
    assert exact_medians(spark.range(100), ["id"])["id"].value == 49.5


@pytest.mark.parametrize(
    "values",
    [[5.0], [1.0, 2.0], [3.0] * 50 + [1.0], [float(x * x) for x in range(250)]],
)
def test_percentile_interpolates_linearly(spark, values):
    result = percentile(spark.createDataFrame(values, "double"), 0.97).first()
    assert result.threshold == pytest.approx(np.percentile(values, 97))
    assert result.n_above == sum(value > result.threshold for value in values)


def test_integers_are_downcast_only_if_all_values_fit(spark):
    df = spark.createDataFrame(
        [(-(2**31), 0, -(2**31) - 1), (2**31 - 1, 2**31, 0)], ["fits", "high", "low"]
    )
    assert dict(downcast_integers(df).dtypes) == {
        "fits": "int",
        "high": "bigint",
        "low": "bigint",
    }


def test_clean_imputes_missing_values_except_label(spark):
    df = spark.createDataFrame(
        [(1, 0.1, None, None), (None, 1e300, None, ""), (1, 0.3, None, "x")],
        "is_fraud bigint, `odd name` double, empty double, text string",
    )
    low, median, high = (pytest.approx(value, rel=1e-7) for value in (0.1, 0.2, 0.3))
    assert clean(df)[0].collect() == [
        (1, low, None, "missing"),
        (None, median, None, ""),
        (1, high, None, "x"),
    ]


def test_median_imputer_save_load_round_trip(spark, tmp_path):
    imputer = MedianImputer({"a": 0.1, "b": None})
    imputer.save(spark, tmp_path)
    assert MedianImputer.load(spark, tmp_path) == imputer


def test_clean_respects_custom_label_column_and_string_fill_value(spark):
    df = spark.createDataFrame(
        [(1, 2.0, "a"), (None, None, None)],
        "chargeback bigint, amount double, text string",
    )
    assert clean(df, "chargeback", "unknown")[0].collect() == [
        (1, 2.0, "a"),
        (None, 2.0, "unknown"),
    ]


def test_time_features_across_day_week_month_and_dst_boundaries(spark):
    dst_transition_offset = 101 * 86_400 + 2 * 3600 + 1800
    offsets_df = spark.createDataFrame(
        [0, -1, 86_400, 4 * 86_400 + 6 * 3600, dst_transition_offset], "int"
    ).toDF("transaction_dt")
    features = (
        with_time_features(offsets_df, decimals=9).drop("transaction_dt").collect()
    )
    assert [row[:3] for row in features] == [
        (3, 0, 11),
        (2, 23, 11),
        (4, 0, 12),
        (0, 6, 12),
        (6, 2, 3),
    ]
    assert features[3][3:] == (1.0, 0.0)
    period_starts = offsets_df.selectExpr(
        f"string({hour_start()})", f"string({week_start()})"
    ).collect()
    assert period_starts[1] == ("2017-11-29 23:00:00", "2017-11-27")
    assert period_starts[4] == ("2018-03-11 02:00:00", "2018-03-05")


def test_sql_literals_round_trip_exactly(spark):
    values = (*EDGE_CASE_STRINGS, -(2**63), 5e-324, 0.1 + 0.2, -math.inf)
    assert spark.range(1).selectExpr(*map(literal, values)).first() == values
