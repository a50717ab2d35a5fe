"""Test jobs on small synthetic inputs with hand-computed results, covering ties, thresholds, duplicates and column types."""

import math
from datetime import date, datetime

import pytest

from cardsieve.plans import csv_drop, monitoring, preparation, reports, weighting
from cardsieve.sources.schemas import SCHEMAS
from cardsieve.streaming import jobs
from tests.awkward_tables import write_rows

DAY, HOUR = 86_400, 3600
SCORED_HEADER = "transaction_id is_fraud iso_score ae_score gmm_score transaction_dt card1 transaction_amt"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job, checks its output column types and returns the sorted rows.

    Each input table is given as a header of space-separated column names followed by its rows.
    """

    def run_job(job, expected_types, **tables):
        for name, (header, *rows) in tables.items():
            write_rows(
                tmp_path / f"{name}.parquet",
                [dict(zip(header.split(), row)) for row in rows],
                SCHEMAS[name],
            )
        result_df = job(spark, str(tmp_path))
        assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
        return sorted(map(tuple, result_df.collect()))

    return run_job


def make_csv_line_table(**files):
    rows = [
        (f"{name}.csv", line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return ["file_name line_no line_text", *rows]


def ids(*values):
    return ["transaction_id", *((value,) for value in values)]


def test_csv_schema_is_inferred_from_all_well_formed_lines(run):
    lines = [
        "whole,gappy,text,none",
        '1,2,3,""',
        '"4",NA,x',
        '"4",NA,x',
        "",
        "z,z,z,z,surplus",
    ]
    files = make_csv_line_table(a=lines, b=["n", "1", "n"])
    assert run(
        csv_drop.csv_schema_inference,
        "string int string string bigint bigint",
        csv_line=files,
    ) == [
        ("a.csv", 1, "whole", "bigint", 3, 0),
        ("a.csv", 2, "gappy", "double", 1, 2),
        ("a.csv", 3, "text", "string", 3, 0),
        ("a.csv", 4, "none", "double", 0, 3),
        ("b.csv", 1, "n", "string", 2, 0),
    ]


def test_scored_files_require_exact_column_names_binary_label_and_three_numeric_scores(
    run,
):
    files = make_csv_line_table(
        scored_a=[
            "gmm_score,is_fraud,ae_score,iso_score",
            "1,1,2,3",
            "1,1,2,3",
            "1,2,2,3",
            "1,0,2",
            "",
            "1,0,2,3,4",
        ],
        scored_b=["Is_Fraud,iso_score,gmm_score", "1,2,3"],
        identity_a=["transaction_id", "1"],
    )
    assert run(
        csv_drop.scored_files_validation,
        "string boolean string bigint bigint",
        csv_line=files,
    ) == [
        ("scored_a.csv", True, "", 5, 2),
        ("scored_b.csv", False, "ae_score,is_fraud", 1, 0),
    ]


def test_fraud_rate_by_weekday_hour_uses_thursday_midnight_epoch(run):
    rows = (1, 1, 0), (2, 0, 7 * DAY + HOUR - 1), (3, 0, HOUR), (4, 0, 4 * DAY)
    transactions = ["transaction_id is_fraud transaction_dt", *rows]
    expected_types = "tinyint tinyint bigint bigint double double"
    assert run(
        preparation.fraud_rate_by_weekday_hour,
        expected_types,
        train_transaction=transactions,
    ) == [
        (0, 0, 1, 0, 0.0, 0.0),
        (3, 0, 2, 1, 0.5, 2.0),
        (3, 1, 1, 0, 0.0, 0.0),
    ]


def test_daily_precision_counts_duplicates_rounds_k_down_and_breaks_ties_by_lowest_id(
    run,
):
    first_day = [
        (1, 0, 5.0, 1.0, 1.0, 0),
        (2, 1, 5.0, 2.0, 0.0, DAY - 1),
        (3, None, 9.0, 9.0, 9.0, 0),
    ]
    second_day = [(10, 1, 1.0, 1.0, 1.0, DAY)] * 2 + [
        (20 + i, 0, 0.0, 0.0, 0.0, DAY) for i in range(297)
    ]
    scored = [SCORED_HEADER, *first_day, *second_day, (4, 1, 9.0, math.nan, 9.0, 0)]
    rows = run(
        reports.daily_precision,
        "date string bigint bigint bigint bigint double",
        scored_transaction=scored,
    )
    assert [row for row in rows if row[1] in ("ae", "iso")] == [
        (date(2017, 11, 30), "ae", 2, 1, 1, 1, 1.0),
        (date(2017, 11, 30), "iso", 2, 1, 1, 0, 0.0),
        (date(2017, 12, 1), "ae", 299, 2, 2, 2, 1.0),
        (date(2017, 12, 1), "iso", 299, 2, 2, 2, 1.0),
    ]


def test_card_alerts_deduplicate_transactions_and_break_ties_by_lowest_id(run):
    top_row = (2, 1, 10.0, 0.0, 0.0, 0, 7, 30.0)
    other_rows = [
        (3, 1, 10.0, 0.0, 0.0, 0, 8, 5.0),
        (4, None, 10.0, 0.0, 0.0, 0, 8, 5.0),
        (1, 0, 1.0, 0.0, 0.0, 0, 7, 1.0),
    ]
    expected_types = "bigint bigint bigint bigint double bigint double"
    assert run(
        reports.card_alert_summary,
        expected_types,
        scored_transaction=[SCORED_HEADER, top_row, top_row, *other_rows],
    ) == [
        (7, 2, 1, 1, 30.0, 2, 4.0),
        (8, 2, 0, 0, 0.0, 3, 4.0),
    ]


def test_detector_overlap_deduplicates_transactions_and_breaks_ties_by_lowest_id(run):
    scored = [
        SCORED_HEADER,
        *[(1, 1, 5.0, 5.0, 0.0)] * 2,
        (2, 0, 5.0, 1.0, 3.0),
        (3, 1, 0.0, 0.0, 3.0),
        (4, 0, 0.0, 0.0, 0.0),
    ]
    assert run(
        reports.detector_overlap,
        "boolean boolean boolean bigint bigint double",
        scored_transaction=scored,
    ) == [
        (False, False, False, 2, 1, 0.5),
        (False, False, True, 1, 0, 0.0),
        (True, True, False, 1, 1, 1.0),
    ]


def test_fraud_amount_capture_lists_all_detectors_without_frauds(run):
    scored = [SCORED_HEADER, (1, 0, 1.0, 1.0, 1.0, 0, 7, 30.0)]
    rows = run(
        reports.fraud_amount_capture,
        "string bigint bigint double double double",
        scored_transaction=scored,
    )
    assert rows == [
        (detector, 0, 0, 0.0, 0.0, None)
        for detector in ("ae", "ensemble", "gmm", "iso")
    ]


def test_weight_scenarios_are_normalised_and_zero_weights_tie_all_rows(run):
    scored = [
        SCORED_HEADER,
        *[(1, 0, 0.0, 0.0, 9.0)] * 2,
        (2, 1, 0.0, 3.0, 0.0),
        (3, 0, 1.0, 0.0, 0.0),
    ]
    expected_types = "string double double double bigint bigint double double"
    scenarios = {
        name: values
        for name, *values in run(
            weighting.weight_scenarios, expected_types, scored_transaction=scored
        )
    }
    assert scenarios["no_gmm"] == pytest.approx([2 / 3, 1 / 3, 0, 1, 1, 1.0, 4.0])
    assert scenarios["equal"] == pytest.approx([1 / 3, 1 / 3, 1 / 3, 1, 0, 0.0, 0.0])
    assert scenarios["zero"] == [0, 0, 0, 1, 0, 0.0, 0.0]


def test_weights_are_tuned_only_on_deduplicated_pre_holdout_transactions(run):
    # The fraud outranks transaction 1 only when the ae weight exceeds 0.5; at exactly 0.5 the lower ID wins the tie.
    tuning_rows = [
        (1, 0, 0.0, 0.0, 1.0, 1),
        (2, 1, 0.0, 1.0, 0.0, 2),
        (3, 0, 0.0, 0.0, 0.0, 3),
        (4, 0, 0.0, 0.0, 0.0, 9),
    ]
    scored = [SCORED_HEADER, *tuning_rows, *[(5, 0, 9.0, 9.0, 9.0, 9)] * 6]
    expected_types = "string double double double bigint bigint bigint double"
    assert run(
        weighting.holdout_weight_validation, expected_types, scored_transaction=scored
    ) == [
        ("holdout", 0.0, 0.55, 0.45, 1, 1, 0, 0.0),
        ("tune", 0.0, 0.55, 0.45, 4, 1, 1, 1.0),
    ]


def test_feature_average_precision_imputes_median_and_groups_ties(run):
    transactions = [
        "transaction_id is_fraud c1",
        (1, 1, 3.0),
        (2, 0, 2.0),
        (3, 1, math.inf),
        (4, 0, 1.0),
    ]
    job = monitoring.feature_average_precision
    expected_types = "string double double"
    ap_by_feature = {
        name: values
        for name, *values in run(
            job, expected_types, train_transaction=transactions, train_identity=ids()
        )
    }
    assert ap_by_feature["c1"] == pytest.approx([(1 + 2 / 3) / 2, (1 / 3 + 2 / 4) / 2])
    assert ap_by_feature["id_01"] == [0.5, 0.5] and len(ap_by_feature) == 72


def test_hourly_alerts_require_finite_positive_score_and_deduplicate_transactions(run):
    first_hour = [
        (1, 1, 0.1),
        (1, 1, 0.1),
        (2, 0, 0.2),
        (3, None, 0.3),
        (4, 1, 0.0),
        (5, 1, math.inf),
    ]
    rows = *((*row, HOUR - 1) for row in first_hour), (6, None, 1.0, HOUR)
    scored = ["transaction_id is_fraud iso_score transaction_dt", *rows]
    expected_types = "timestamp_ntz bigint bigint bigint bigint double"
    assert run(
        jobs.stream_hourly_alerts, expected_types, scored_transaction=scored
    ) == [
        (datetime(2017, 11, 30, 0), 5, 3, 2, 1, 0.5),
        (datetime(2017, 11, 30, 1), 1, 1, 0, 0, None),
    ]
