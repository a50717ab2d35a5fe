"""Tests for reports on degenerate score exports, including column pruning and predicate pushdown."""

import shutil

import pytest

from cardsieve.evaluation import metrics
from cardsieve.plans import monitoring, reports, weighting
from cardsieve.sources.schemas import SCHEMAS
from tests.awkward_tables import write_rows
from tests.building import get_physical_plan


def write_scored_csv(data_dir, **column_values):
    rows = [
        {"transaction_id": i, "transaction_dt": 0, "card1": 1, **column_values}
        for i in range(3)
    ]
    write_rows(
        data_dir / "scored_transaction.parquet", rows, SCHEMAS["scored_transaction"]
    )
    return str(data_dir)


def test_average_precision_is_not_interpolated_and_groups_tied_scores(spark):
    df = spark.createDataFrame(
        [(1, 5.0), (0, 4.0), (1, 3.0), (0, 2.0), (1, 1.0)], "is_fraud int, score double"
    )
    result_df = metrics.average_precision(
        df, {"steps": "score", "constant": "1D"}
    ).drop("n_rows", "n_frauds")
    assert dict(result_df.collect()) == pytest.approx(
        {"steps": (1 + 2 / 3 + 3 / 5) / 3, "constant": 3 / 5}
    )


def test_top_k_size_is_computed_without_rounding_error(spark):
    df = spark.range(100).selectExpr(
        "id AS transaction_id", "1 AS is_fraud", "double(id) AS score"
    )
    sizes_df = metrics.precision_at(df, {"only": "score"}, [0.001, 0.29, 1]).select(
        "top_share", "k"
    )
    assert dict(sizes_df.collect()) == {0.001: 1, 0.29: 29, 1: 100}


@pytest.mark.parametrize(
    "job",
    [
        reports.precision_curve,
        reports.approx_precision_curve,
        reports.precision_table,
        reports.lift_over_random,
        reports.score_ranks,
        reports.review_queue,
        reports.card_alert_summary,
        reports.detector_overlap,
        weighting.best_ensemble_weights,
        weighting.best_weights_by_product,
        weighting.holdout_weight_validation,
        monitoring.score_drift_ks,
    ],
    ids=lambda job: job.__name__,
)
def test_export_without_scores_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_scored_csv(tmp_path, is_fraud=1)).collect() == []


def test_export_without_scores_still_lists_every_detector(spark, tmp_path):
    data_dir = write_scored_csv(tmp_path, is_fraud=1)
    for job in (reports.average_precision, reports.approx_average_precision):
        assert job(spark, data_dir).drop("detector").collect() == [(0, 0, 0.0)] * 4
    assert (
        reports.contamination_thresholds(spark, data_dir).drop("detector").collect()
        == [(0, None, 0)] * 3
    )
    assert (
        reports.approx_score_thresholds(spark, data_dir)
        .drop("detector", "top_pct")
        .collect()
        == [(0, None)] * 12
    )


def test_lift_and_recall_are_null_without_frauds(spark, tmp_path):
    data_dir = write_scored_csv(
        tmp_path, is_fraud=0, iso_score=1.0, ae_score=2.0, gmm_score=3.0
    )
    assert reports.lift_over_random(spark, data_dir).collect() == [
        (3, 1, 0, 0.0, 0.0, None)
    ]
    assert {
        row.recall for row in reports.precision_recall_curve(spark, data_dir).collect()
    } == {None}
    assert (
        reports.ensemble_scores(spark, data_dir).first().ensemble_score
        == 0.4 * 1 + 0.3 * 2 + 0.3 * 3
    )


def test_scan_prunes_columns_and_pushes_down_label_filter(
    spark, small_dir, tmp_path, capsys
):
    shutil.copyfile(
        f"{small_dir}/scored_transaction.parquet",
        tmp_path / "scored_transaction.parquet",
    )
    plan = get_physical_plan(
        reports.precision_recall_curve(spark, tmp_path), capsys, "formatted"
    )
    assert (
        "ReadSchema: struct<is_fraud:bigint,iso_score:double,gmm_score:double,ae_score:double>"
        in plan
    )
    assert "In(is_fraud, [0,1])" in plan
