"""Text quality classifier based on ordinal regression over hashed text features.

Each word yields three features: its lowercase form, its shape ("Hello," is "Aa,") and the distance to its previous
occurrence. Feature values are the square root of count / word count, so long and short texts are on the same scale.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cardsieve.llm.labelled import sample_labels
from cardsieve.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from cardsieve.llm.tasks import select_id_and_text, to_struct_array, text_udf
from cardsieve.llm.words import (
    TokenizedTexts,
    count_pairs,
    hash_strings,
    lengths_to_offsets,
    splitmix64,
)

# Word-shape replacements for runs of lowercase or uncased letters, uppercase letters and digits.
_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: observed grades (ascending), one weight per hash bucket, and thresholds between adjacent grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        grade: str = "quality",
        max_examples: int = 20_000,
        n_buckets: int = 1 << 13,
        penalty: float = 0.1,
    ) -> QualityModel:
        """Train on the documents that have a numeric ``grade`` in ``ratings``, on any scale.

        At most ``max_examples`` ratings are sampled by a hash of the id. Executors reduce each text to at most
        ``n_buckets`` features, and only those are collected to the driver. Null ratings are ignored and duplicate
        ratings count once. If an id has several texts, the lexicographically greatest is used.
        """

        def hash_features(texts: pa.Array) -> pa.Array:
            lengths, columns, values = _extract_features(texts, n_buckets)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(lengths),
                to_struct_array(column=columns, value=values),
            )

        labelled_docs = select_id_and_text(docs).join(
            sample_labels(ratings, grade, max_examples), "doc_id"
        )
        examples = (
            labelled_docs.groupBy("doc_id", "label")
            .agg({"text": "max"})
            .toDF("doc_id", "label", "text")
        )
        features = text_udf(hash_features, "array<struct<column int, value float>>")(
            "text"
        )
        table = examples.select("label", features.alias("features")).toArrow()
        blocks = [
            _to_sparse_rows(batch["features"])
            for batch in table.to_batches(_BLOCK_ROWS)
        ]
        grades, grade_indices = np.unique(
            table["label"].to_numpy(), return_inverse=True
        )
        return cls(
            grades, *fit_cumulative_link(blocks, n_buckets, grade_indices, penalty)
        )

    def assess(self, text: Column | str, min_grade: float) -> Column:
        """Return a struct column of ``expected_grade`` and ``tail_probability``, which is P(grade >= ``min_grade``).

        A null, empty or blank text gets the lowest grade with probability 1. If the training data had only one grade,
        every text gets that grade. If it had none, the expected grade is null and the tail probability is 1, so an
        untrained model rejects nothing.
        """

        def assess_quality(texts: pa.Array) -> pa.Array:
            if not len(self.grades):
                return to_struct_array(
                    expected_grade=pa.nulls(len(texts)),
                    tail_probability=np.ones(len(texts)),
                )
            features = _extract_features(texts, len(self.weights))
            has_words = features.lengths > 0
            prob_above = (
                sigmoid(features.times(self.weights)[:, None] - self.thresholds)
                * has_words[:, None]
            )
            prob_at_least = np.column_stack(
                [np.ones(len(texts)), prob_above, np.zeros(len(texts))]
            )
            return to_struct_array(
                expected_grade=self.grades[0] + prob_above @ np.diff(self.grades),
                tail_probability=prob_at_least[
                    :, np.searchsorted(self.grades, min_grade)
                ],
            )

        return text_udf(
            assess_quality, "expected_grade double, tail_probability double"
        )(text)


def _to_sparse_rows(features: pa.ListArray) -> SparseRows:
    """Return a zero-copy ``SparseRows`` view of the collected features."""
    return SparseRows(
        features.value_lengths().to_numpy(),
        *(field.to_numpy() for field in features.flatten().flatten()),
    )


def _extract_features(texts: pa.Array, n_buckets: int) -> SparseRows:
    words = TokenizedTexts.of(texts)
    shapes = pa.array(words.vocabulary, pa.string())
    for pattern, symbol in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    text_indices = words.text_nos()
    feature_groups = (
        (hash_strings([word.lower() for word in words.vocabulary]), words.codes),
        (
            hash_strings(shapes.dictionary.to_pylist(), seed=1),
            shapes.indices.to_numpy()[words.codes],
        ),
        (
            splitmix64(np.arange(64, dtype=np.uint64)),
            _log_repeat_distances(words.codes, text_indices),
        ),
    )
    buckets = np.concatenate(
        [
            (hashes % np.uint64(n_buckets)).astype(np.int32)[codes]
            for hashes, codes in feature_groups
        ]
    )
    rows, columns, counts = count_pairs(
        np.tile(text_indices, len(feature_groups)), buckets
    )
    values = np.sqrt(counts / np.diff(words.offsets)[rows]).astype(np.float32)
    return SparseRows(np.bincount(rows, minlength=words.n_texts), columns, values)


def _log_repeat_distances(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the same text, or 0 if it has none."""
    positions = (
        np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    )
    previous, current = positions[:-1], positions[1:]
    is_repeat = (codes[previous] == codes[current]) & (
        text_indices[previous] == text_indices[current]
    )
    log_distances = np.zeros(len(codes), np.int32)
    log_distances[current[is_repeat]] = np.frexp((current - previous)[is_repeat])[1]
    return log_distances
