"""Toxicity scoring with a k-nearest-neighbour classifier over exact TF-IDF cosine similarity.

A few abusive words barely affect the cosine similarity of two long texts, so neighbours tend to match on topic rather
than tone. As is usual for kNN text classifiers (Yang and Pedersen, 1997), supervised feature selection therefore limits
the vectors to discriminative terms. Neighbour votes are calibrated to probabilities by Platt scaling, fitted on
out-of-fold votes: each example is scored with a vocabulary and an index built without its fold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardsieve.llm.block_max import BlockMaxIndex
from cardsieve.llm.labelled import sample_labels
from cardsieve.llm.ordinal import SparseRows, fit_cumulative_link
from cardsieve.llm.tasks import (
    select_id_and_text,
    broadcast_value,
    to_struct_array,
    iter_text_slices,
    text_udf,
)
from cardsieve.llm.words import TokenizedTexts, count_pairs, lengths_to_offsets
from cardsieve.operators.joins import deduplicate_by_key
from cardsieve.sources.workspace import materialize

_TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_KNN_RESULT_SCHEMA = "vote double, terms array<int>, neighbours array<struct<doc_id bigint, similarity double, toxic boolean>>"
_N_FOLDS = 5

# Assign folds by text hash so that duplicates of an example cannot leak into its out-of-fold vote.
_FOLD_SQL = f"int(pmod(text_hash, {_N_FOLDS}))"

# Cosine similarity ignores how many selected terms support it. A text with this many gets a confidence weight of 0.5.
_HALF_SATURATION = 4

# The index is broadcast and takes about 40 bytes per posting per fold.
_MAX_POSTINGS = 2_000_000


@dataclass(frozen=True)
class ToxicityConfig:
    """Classifier settings. ``max_examples`` caps the labelled training rows and ``max_terms`` the vocabulary size.

    A term is selected if its toxicity odds ratio is at least ``min_odds_ratio`` and its p-value is at most
    ``significance``.
    """

    n_neighbours: int = 15
    max_examples: int = 200_000
    max_terms: int = 4096
    min_odds_ratio: float = 8.0
    significance: float = 2e-4


def score_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    config: ToxicityConfig = ToxicityConfig(),
) -> DataFrame:
    """Score every row of ``docs_df``, training on those labelled in ``labels_df``. A ``label_col`` above 0 means toxic.

    Returns ``doc_id``, the calibrated ``score``, the raw ``vote`` and, as evidence, the text's selected ``terms`` and
    its ``neighbours`` (``doc_id``, ``similarity``, ``toxic``), nearest first. Each neighbour is weighted by its squared
    cosine similarity, discounted if either text has few selected terms. One non-toxic pseudo-vote is added, so weak
    evidence has little effect.

    The score depends only on the text. A text with no selected terms, such as a null or empty one, has no neighbours
    and is scored as a vote of 0. If there are no labels, all scores are 0. Ties between neighbours are broken by the
    lower text hash. Duplicates of a labelled text count as one example, and null labels are ignored. Every row is
    scored, including duplicates and rows with a null id.
    """
    spark = docs_df.sparkSession
    texts_df = select_id_and_text(docs_df).withColumn("text_hash", F.xxhash64("text"))
    sample_df = sample_labels(labels_df, label_col, config.max_examples).selectExpr(
        "doc_id", "label > 0 AS toxic"
    )
    labelled_df = texts_df.join(sample_df, "doc_id").withColumn(
        "example", F.xxhash64("text_hash", "toxic")
    )
    vocabulary, term_masks = _select_terms(
        deduplicate_by_key(labelled_df, "example"), config
    )
    vectors_df = materialize(
        texts_df.select("doc_id", "text_hash", _count_terms(vocabulary).alias("counts"))
    )

    grouped = vectors_df.join(sample_df, "doc_id").groupBy(
        "text_hash", "toxic", "counts"
    )
    examples_df = materialize(
        grouped.agg(F.min("doc_id").alias("doc_id")).withColumn(
            "fold", F.expr(_FOLD_SQL)
        )
    )
    examples = _collect_examples(examples_df)
    idf = _compute_idf(vectors_df, len(vocabulary))
    *fold_indexes, full_index = (
        _KnnIndex(
            examples.filter(pc.field("fold") != fold),
            idf * term_mask,
            config.n_neighbours,
        )
        for fold, term_mask in enumerate(term_masks)
    )
    score = _fit_platt_scaling(
        examples_df.select(
            "toxic", _knn_vote(spark, fold_indexes, F.col("fold"))["vote"].alias("vote")
        )
    )

    votes_df = vectors_df.select(
        "doc_id", _knn_vote(spark, [full_index], F.lit(0)).alias("poll")
    ).select("doc_id", "poll.*")
    term_lookup = F.split(F.lit(" ".join(vocabulary)), " ")
    terms = F.transform("terms", lambda term_id: term_lookup[term_id]).alias("terms")
    return votes_df.select("doc_id", score.alias("score"), "vote", terms, "neighbours")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts).refined(
        lambda word: (
            [word.lower()] if word.isalpha() else _TERM_PATTERN.findall(word.lower())
        )
    )


def _select_terms(
    labelled_df: DataFrame, config: ToxicityConfig
) -> tuple[list[str], np.ndarray]:
    """Return the vocabulary and its selection masks: one per held-out fold, followed by one for the full training set."""
    n_cells = 2 * _N_FOLDS
    count_cols = [
        f"{class_name}_{fold}"
        for class_name in ("clean", "toxic")
        for fold in range(_N_FOLDS)
    ]

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            tokens = _tokenize(batch["text"])
            text_indices, codes, _ = count_pairs(tokens.text_nos(), tokens.codes)
            flat_indices = codes * n_cells + batch["cell"].to_numpy()[text_indices]
            counts = np.bincount(
                flat_indices, minlength=len(tokens.vocabulary) * n_cells
            ).reshape(-1, n_cells)
            yield pa.record_batch(
                [pa.array(tokens.vocabulary, pa.string()), *counts.T],
                ["term", *count_cols],
            )

    partial_counts_df = labelled_df.selectExpr(
        "text", f"int(toxic) * {_N_FOLDS} + {_FOLD_SQL} AS cell"
    ).mapInArrow(
        count_documents,
        ", ".join(["term string", *(f"{name} bigint" for name in count_cols)]),
    )
    counts_df = materialize(
        partial_counts_df.groupBy("term").sum().toDF("term", *count_cols)
    )
    clean = " + ".join(count_cols[:_N_FOLDS])
    toxic = " + ".join(count_cols[_N_FOLDS:])
    n_clean, n_toxic = counts_df.selectExpr(f"sum({clean})", f"sum({toxic})").first()
    if not n_clean or not n_toxic:
        return [], np.zeros((_N_FOLDS + 1, 0), bool)

    # Compute the base rate over all term occurrences to account for toxic texts being longer or shorter.
    count_exprs = [
        (f"{toxic} - toxic_{fold}", f"{clean} - clean_{fold}")
        for fold in range(_N_FOLDS)
    ] + [(toxic, clean)]
    llr_scores = [
        _log_likelihood_ratio(F.expr(pos), F.expr(neg), n_toxic / n_clean, config)
        for pos, neg in count_exprs
    ]
    scored_df = counts_df.select("term", F.array(*llr_scores).alias("strengths")).where(
        "array_max(strengths) > 0"
    )
    top_terms = scored_df.orderBy(F.array_max("strengths").desc(), "term").take(
        config.max_terms
    )
    return [row.term for row in top_terms], np.reshape(
        [row.strengths for row in top_terms], (-1, _N_FOLDS + 1)
    ).T > 0


def _log_likelihood_ratio(
    n_toxic: Column, n_clean: Column, base_odds: float, config: ToxicityConfig
) -> Column:
    """Return the log-likelihood ratio of a term's toxicity rate against the base rate, or 0 if it is not selected."""
    base_rate = base_odds / (1 + base_odds)
    toxic_llr, clean_llr = (
        F.when(
            count > 0, count * F.log(count / ((n_toxic + n_clean) * prior))
        ).otherwise(0)
        for count, prior in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    llr = toxic_llr + clean_llr
    is_selected = (n_toxic > n_clean * base_odds * config.min_odds_ratio) & (
        llr >= -math.log(config.significance)
    )
    return F.when(is_selected, llr).otherwise(0)


def _count_terms(vocabulary: Sequence[str]) -> Column:
    """Return the id and count of each vocabulary term in the ``text`` column, sorted by term id."""
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}

    def compute_term_counts(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        term_ids = np.array(
            [term_to_id.get(token, -1) for token in tokens.vocabulary], np.int32
        )[tokens.codes]
        text_indices, terms, counts = count_pairs(
            tokens.text_nos()[term_ids >= 0], term_ids[term_ids >= 0]
        )
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, to_struct_array(term=terms, n=counts))

    return text_udf(compute_term_counts, "array<struct<term int, n int>>")("text")


def _compute_idf(vectors_df: DataFrame, n_terms: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""
    table = (
        vectors_df.selectExpr("explode(counts.term) AS term")
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.bincount(
        table["term"].to_numpy(), table["count"].to_numpy(), n_terms
    )
    return 1 + np.log((1 + vectors_df.count()) / (1 + doc_frequencies))


def _collect_examples(examples_df: DataFrame) -> pa.Table:
    """Collect the examples with at least one term, sorted in tie-breaking order."""
    non_empty_df = examples_df.where("size(counts) > 0")
    if (non_empty_df.selectExpr("sum(size(counts))").first()[0] or 0) > _MAX_POSTINGS:
        raise ValueError(
            f"the index would hold over {_MAX_POSTINGS} postings; lower max_examples or max_terms"
        )
    return non_empty_df.toArrow().sort_by(
        [("text_hash", "ascending"), ("toxic", "ascending")]
    )


class _KnnIndex:
    """Nearest-neighbour index of labelled examples. Terms with an ``idf`` of 0 are treated as out of vocabulary."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, n_neighbours: int) -> None:
        self._idf, self._n_neighbours = idf, n_neighbours
        self._doc_ids = examples["doc_id"].to_numpy()
        self._toxic = examples["toxic"].to_numpy()
        term_counts = examples["counts"].combine_chunks()
        terms, counts = (field.to_numpy() for field in term_counts.flatten().flatten())
        *postings, self._firmness = self._vectors(
            pc.list_parent_indices(term_counts).to_numpy(), terms, counts
        )
        self._index = BlockMaxIndex(*postings, len(idf))

    def _vectors(
        self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return L2-normalised TF-IDF vectors as rows, terms and weights, plus each row's confidence from 0 to 1."""
        in_vocab = self._idf[terms] > 0
        rows = rows[in_vocab]
        terms = terms[in_vocab]
        tf = 1 + np.log(counts[in_vocab])
        weights = tf * self._idf[terms]
        sq_norms = np.bincount(rows, tf**2, minlength=1)
        return (
            rows,
            terms,
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
            sq_norms / (sq_norms + _HALF_SATURATION),
        )

    def poll(
        self, terms: np.ndarray, counts: np.ndarray
    ) -> tuple[float, list[int], list[tuple[int, float, bool]]]:
        _, terms, weights, (confidence,) = self._vectors(
            np.zeros(len(terms), np.intp), terms, counts
        )
        nearest, similarities = self._index.nearest(terms, weights, self._n_neighbours)
        is_toxic = self._toxic[nearest]
        votes = np.square(similarities) * confidence * self._firmness[nearest]
        neighbours = zip(
            self._doc_ids[nearest].tolist(), similarities.tolist(), is_toxic.tolist()
        )
        return (
            float(votes @ is_toxic / (1 + votes.sum())),
            terms.tolist(),
            list(neighbours),
        )


def _knn_vote(
    spark: SparkSession, indexes: Sequence[_KnnIndex], index_id: Column
) -> Column:
    """Query the index at ``index_id`` with each row's ``counts``, returning its ``vote``, ``terms`` and ``neighbours``."""
    get_indexes = broadcast_value(spark, indexes)
    result_type = to_arrow_type(StructType.fromDDL(_KNN_RESULT_SCHEMA))

    @F.arrow_udf(_KNN_RESULT_SCHEMA)
    def query_neighbours(term_counts: pa.Array, index_ids: pa.Array) -> pa.Array:
        terms, counts = (field.to_numpy() for field in term_counts.flatten().flatten())
        offsets = lengths_to_offsets(term_counts.value_lengths().to_numpy()).tolist()
        results = (
            (
                get_indexes()[i].poll(terms[start:stop], counts[start:stop])
                if start < stop
                else (0.0, [], [])
            )
            for start, stop, i in zip(offsets, offsets[1:], index_ids.to_pylist())
        )
        return pa.array(results, result_type)

    return query_neighbours("counts", index_id)


def _fit_platt_scaling(votes_df: DataFrame) -> Column:
    """Fit the probability of ``toxic`` as an increasing logistic function of ``vote``, using Platt's smoothed targets."""
    table = (
        votes_df.groupBy(F.round("vote", 3).alias("vote"), "toxic").count().toArrow()
    )
    table = table.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    votes, is_toxic, counts = (column.to_numpy() for column in table.columns)
    if not is_toxic.any():
        return F.lit(0.0)
    targets = np.where(
        is_toxic,
        1 - 1 / (counts[is_toxic].sum() + 2),
        1 / (counts[~is_toxic].sum() + 2),
    )

    # Encode each soft target as two weighted samples, one non-toxic and one toxic.
    n_rows = 2 * len(votes)
    sample_weights = np.concatenate([counts * (1 - targets), counts * targets])
    features = SparseRows(
        np.ones(n_rows, np.intp), np.zeros(n_rows, np.intp), np.tile(votes, 2)
    )
    (slope,), (threshold,) = fit_cumulative_link(
        [features], 1, np.repeat([0, 1], len(votes)), 1e-3, sample_weights
    )
    if slope <= 0:
        return F.lit(float(np.average(targets, weights=counts)))
    return 1 / (1 + F.exp(float(threshold) - float(slope) * F.col("vote")))
