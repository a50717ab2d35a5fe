"""Tests for toxicity scoring. All texts and toxic words are synthetic."""

from random import Random

import numpy as np
import pytest
from cardsieve.llm.block_max import BlockMaxIndex
from cardsieve.llm.toxicity import score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

TOXIC_WORDS = ["grumbix", "snarfle", "dwoggle", "zibbér", "quonk"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_block_max_index_matches_brute_force_with_ties_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.geometric(0.5, (3000, 20)) * (rng.random((3000, 20)) < 0.1) * 1.0
    index = BlockMaxIndex(
        *np.nonzero(matrix), matrix[matrix > 0], n_terms=21, block_size=8
    )
    scored_batches = []
    original_scores = index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda *args: scored_batches.append(original_scores(*args))
        or scored_batches[-1],
    )
    for query in matrix[:200]:
        dot_products = matrix @ query
        top_k = np.argsort(-dot_products, kind="stable")[
            : min(10, np.count_nonzero(dot_products))
        ]
        examples, scores = index.nearest(np.flatnonzero(query), query[query > 0], k=10)
        assert (examples.tolist(), scores.tolist()) == (
            top_k.tolist(),
            dot_products[top_k].tolist(),
        )
    assert (
        sum(len(examples) for examples, _ in scored_batches)
        < np.count_nonzero(matrix[:200] @ matrix.T) / 3
    )
    assert not len(index.nearest(np.array([20]), np.ones(1), k=10)[0])


def test_detects_unlabelled_toxic_docs_and_returns_exact_nearest_neighbours(spark):
    rng = Random(0)
    term_counts = np.array(
        [[rng.randint(0, 2) * (i % 8 == 0) for _ in TOXIC_WORDS] for i in range(800)]
    )
    texts = (
        f"{generate_text(i, 80)} {', '.join(np.repeat(TOXIC_WORDS, counts))}!".upper()
        for i, counts in enumerate(term_counts)
    )
    rows = list(enumerate(texts, 100))
    labels = [
        (100 + i, int(counts.any())) for i, counts in enumerate(term_counts[:600])
    ]
    labels += [labels[0], (1, 0), (4, 0), (5, None), (None, 1), (-404, 1)]
    result = score_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels)
    ).collect()
    assert len(result) == len(rows + EDGE_CASE_ROWS)

    result_by_id = {row.doc_id: row for row in result}
    idf = 1 + np.log((1 + len(result)) / (1 + np.count_nonzero(term_counts, axis=0)))
    vectors = (term_counts > 0) * (1 + np.log(term_counts.clip(1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    for i in range(600, 800):
        row, cosines = result_by_id[100 + i], vectors[:600] @ vectors[i]
        assert row.score > 0.9 if term_counts[i].any() else row.score < 0.05
        assert set(row.terms) == set(np.repeat(TOXIC_WORDS, term_counts[i]))
        assert [neighbour.similarity for neighbour in row.neighbours] == pytest.approx(
            sorted(cosines[cosines > 0])[::-1][:15]
        )
        for doc_id, similarity, toxic in row.neighbours:
            assert toxic and similarity == pytest.approx(cosines[doc_id - 100])
    assert {result_by_id[doc_id].score for doc_id, _ in EDGE_CASE_ROWS} == {
        result_by_id[101].score
    }


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 0), ([(4, 0)], 0), ([(4, 1)], 2 / 3), ([(4, 1), (4, 0)], 0.5)],
)
def test_uninformative_labels_produce_constant_score(spark, odd_docs, known, score):
    scores = [
        row.score
        for row in score_toxicity(odd_docs, make_labels_df(spark, known)).collect()
    ]
    assert scores == pytest.approx([score] * len(EDGE_CASE_ROWS))


def test_empty_input_returns_no_rows(spark, no_docs):
    assert score_toxicity(no_docs, make_labels_df(spark, [(1, 1)])).collect() == []
