"""Check that the approximate jobs match the exact results within their documented error bounds."""

import numpy as np
import pytest

from cardsieve.evaluation import estimates, metrics
from cardsieve.plans import encoding, reports, reports_sql
from tests import brute_force
from tests.comparing import run_sql


@pytest.fixture(scope="module", params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def training(data_dir):
    return brute_force.read_joined_transactions(data_dir, "train")


def drop_missing(series):
    return series.dropna() if series.dtype == object else series[np.isfinite(series)]


def test_approx_distinct_levels(spark, data_dir, training):
    counts = encoding.approx_distinct_levels(spark, data_dir).collect()
    assert len(counts) == 25
    for name, n_values, n_levels in counts:
        values = drop_missing(training[name])
        assert (n_values, n_levels) == (
            len(values),
            pytest.approx(values.nunique(), rel=0.03),
        )


def test_approx_frequent_levels(spark, data_dir, training):
    result_pdf = encoding.approx_frequent_levels(spark, data_dir).toPandas()
    for name in training.select_dtypes(object):
        shares = (
            training[name]
            .astype("string")
            .fillna("missing")
            .value_counts(normalize=True)
        )
        estimated = dict(
            result_pdf.loc[
                result_pdf.column_name == name, ["level_text", "level_share"]
            ].values
        )
        assert (
            set(shares.index[shares > 0.01])
            <= set(estimated)
            <= set(shares.index[shares >= 0.005])
        )
        assert estimated == pytest.approx(
            {level: shares[level] for level in estimated}, abs=0.0025
        )


def test_approx_score_thresholds(spark, data_dir):
    scored_pdf = brute_force.table(data_dir, "scored_transaction")
    thresholds = reports.approx_score_thresholds(spark, data_dir).collect()
    assert len(thresholds) == 12
    for detector, top_pct, n_values, threshold in thresholds:
        values = drop_missing(scored_pdf[f"{detector}_score"])
        assert n_values == len(values)
        assert (values > threshold).sum() <= n_values * (top_pct + 0.05) / 100 + 1
        assert (values < threshold).sum() <= n_values * (100.05 - top_pct) / 100 + 1


def test_approx_average_precision(spark, data_dir):
    exact = {
        row.pop("detector"): row
        for row in run_sql(data_dir, reports_sql.AVERAGE_PRECISION).to_pylist()
    }
    for estimate in (
        reports.approx_average_precision(spark, data_dir).toArrow().to_pylist()
    ):
        assert exact.pop(estimate.pop("detector")) == pytest.approx(estimate, abs=0.005)
    assert not exact


def test_approx_precision_curve_is_within_tie_breaking_bounds(spark, data_dir):
    scored_pdf = brute_force.table(data_dir, "scored_transaction").dropna(
        subset="is_fraud"
    )
    scored_pdf = scored_pdf[
        np.isfinite(scored_pdf[["iso_score", "ae_score", "gmm_score"]]).all(axis=1)
    ]
    curves = reports.approx_precision_curve(spark, data_dir).toPandas()
    assert len(curves) == 4000
    for detector in ("iso", "ae", "gmm"):
        curve = curves[curves.detector == detector]
        min_hits, max_hits = (
            scored_pdf.sort_values(
                [f"{detector}_score", "is_fraud"], ascending=[False, frauds_last]
            )
            .is_fraud.cumsum()
            .values
            for frauds_last in (True, False)
        )
        assert (
            curve.k == np.maximum(1, len(scored_pdf) * curve.per_mille // 1000)
        ).all()
        assert (
            (curve.precision_at_k * curve.k)
            .between(min_hits[curve.k - 1] - 1, max_hits[curve.k - 1] + 1)
            .all()
        )


@pytest.mark.parametrize("fraud_rate", [0.0001, 0.6])
def test_error_is_bounded_when_frauds_are_rare_or_outnumber_buckets(spark, fraud_rate):
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id AS transaction_id",
        f"int(rand(1) < {fraud_rate}) AS is_fraud",
        "randn(2) AS noise",
    )
    score_exprs = {"sharp": "noise + 4 * is_fraud"}
    approx_ap = (
        estimates.approx_average_precision(df, score_exprs).first().average_precision
    )
    assert approx_ap == pytest.approx(
        metrics.average_precision(df, score_exprs).first().average_precision, abs=0.002
    )
    approx_curve = (
        estimates.approx_precision_curve(df, score_exprs)
        .orderBy("per_mille")
        .toPandas()
    )
    exact_curve = (
        metrics.precision_curve(df, score_exprs).orderBy("per_mille").toPandas()
    )
    assert (
        abs(approx_curve.precision_at_k * approx_curve.k - exact_curve.hits).max()
        <= 1 + exact_curve.n_frauds[0] / 5000
    )
