from random import Random

import numpy as np
import pytest
from cardsieve.llm.labelled import sample_labels
from cardsieve.llm.ordinal import SparseRows, fit_cumulative_link
from cardsieve.llm.quality import QualityModel
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

# Fraction of words deliberately corrupted in the synthetic texts for each grade.
NOISE_RATE_BY_GRADE = {1: 0.8, 2: 0.4, 3: 0.12, 5: 0.0}


def generate_noisy_text(seed, grade):
    rng = Random(seed)
    words = generate_text(seed, 150).split()
    return " ".join(
        f"{word.upper()}#!" if rng.random() < NOISE_RATE_BY_GRADE[grade] else word
        for word in words
    )


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, 0.5, 1.0]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    blocks = [
        SparseRows(np.full(len(block), 3), np.nonzero(block)[1], block.ravel())
        for block in np.split(features, 4)
    ]
    fitted_params = fit_cumulative_link(blocks, 3, grades, penalty=0.1)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.06
    )


def test_predicts_held_out_grades_on_non_uniform_scale(spark):
    grades = list(enumerate(list(NOISE_RATE_BY_GRADE) * 100))
    docs = documents(
        spark,
        [(doc_id, generate_noisy_text(doc_id, grade)) for doc_id, grade in grades],
    )
    model = QualityModel.fit(docs, make_ratings_df(spark, grades[:300]))
    assert (
        model.grades.tolist() == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )
    predictions = dict(
        docs.filter("doc_id >= 300")
        .select("doc_id", model.assess("text", min_grade=3))
        .collect()
    )
    assert (
        np.mean(
            [
                abs(predictions[doc_id].expected_grade - grade)
                for doc_id, grade in grades[300:]
            ]
        )
        < 0.2
    )
    assert all(
        (predictions[doc_id].tail_probability > 0.5) == (grade >= 3)
        for doc_id, grade in grades[300:]
    )


def test_fits_and_scores_edge_case_rows(spark, odd_docs):
    ratings_df = make_ratings_df(
        spark,
        [
            (1, 0),
            (4, 1),
            (4, 1),
            (6, 1),
            (6, 0),
            (9, 1),
            (-7, 0),
            (5, None),
            (None, 1),
            (404, 1),
        ],
    )
    rows = odd_docs.select(
        "doc_id", QualityModel.fit(odd_docs, ratings_df).assess("text", 1)
    ).collect()
    predictions = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and predictions[1] == predictions[
        2
    ] == predictions[3] == (0, 0)
    assert (
        predictions[4] == predictions[5]
        and predictions[-7].tail_probability < 0.5 < predictions[9].tail_probability
    )


@pytest.mark.parametrize(
    ("rated", "verdict"), [([], (None, 1)), ([(4, 3)], (3, 1)), ([(4, 0)], (0, 0))]
)
def test_prediction_is_constant_with_fewer_than_two_grades(
    spark, odd_docs, rated, verdict
):
    model = QualityModel.fit(odd_docs, make_ratings_df(spark, rated))
    assert odd_docs.select(model.assess("text", 1)).distinct().collect() == [(verdict,)]


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        no_docs.select(
            QualityModel.fit(no_docs, make_ratings_df(spark, [(1, 1)])).assess(
                "text", 1
            )
        ).collect()
        == []
    )


def test_label_sample_is_bounded_and_independent_of_row_order(spark):
    ratings_df = spark.range(500).selectExpr("id AS doc_id", "id % 2 AS quality")
    first, second = (
        sorted(sample_labels(df, "quality", 50).collect())
        for df in (ratings_df, ratings_df.repartition(7))
    )
    assert first == second and len(first) == 50
