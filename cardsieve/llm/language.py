"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent 1-, 2- and 3-grams of lowercased words, with a space marking each word boundary. A
text is assigned the language whose profile has the smallest out-of-place distance from its own. Frequency ties are
broken by n-gram length, shortest first, and then by code point.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.tasks import to_struct_array, iter_text_slices, text_udf
from cardsieve.llm.words import lengths_to_offsets

UNDETERMINED = "und"

_UNDETERMINED_RESULT = (UNDETERMINED, 0.0, 0.0)
_MAX_LANGUAGES = 256
_WORD_BOUNDARY = ord(" ")
_CODE_POINT_BITS = 21
_COUNTED_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks per language. ``grams`` is sorted.

    ``ranks[i, j]`` is the rank of ``grams[i]`` in language ``j``, or -1 if it is not in that language's profile.
    """

    languages: Sequence[str]
    grams: np.ndarray
    ranks: np.ndarray
    profile_size: int

    @classmethod
    def fit(
        cls, docs_df: DataFrame, lang_column: str = "lang", profile_size: int = 2000
    ) -> LanguageProfiles:
        """Fit profiles on the ``text`` of every row with a non-null ``lang_column``. Rows are not deduplicated.

        Counts are pre-aggregated in each task and shuffled by n-gram, so a dominant language does not cause skew. Only
        the top ``profile_size`` n-grams per language are collected. More than 256 languages raise a ``ValueError``.
        """
        labelled_df = docs_df.select(
            docs_df[lang_column].cast("string").alias("lang"),
            F.col("text").cast("string"),
        ).dropna()
        counts_df = labelled_df.mapInArrow(
            _count_ngrams_by_language, "lang string, gram bigint, n bigint"
        )
        ranked_df = top_ngrams_per_language(
            counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")), profile_size
        )
        table = ranked_df.limit(_MAX_LANGUAGES * profile_size + 1).toArrow()
        languages, lang_indices = np.unique(
            table["lang"].to_numpy(), return_inverse=True
        )
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(
                f"the column {lang_column} names more than {_MAX_LANGUAGES} languages"
            )
        grams, gram_indices = np.unique(table["gram"].to_numpy(), return_inverse=True)
        ranks = np.full(
            (len(grams), len(languages)), -1, np.min_scalar_type(-profile_size - 1)
        )
        ranks[gram_indices, lang_indices] = table["rank"].to_numpy() - 1
        return cls(languages.tolist(), grams, ranks, profile_size)

    def identify(self, text: Column | str, n_grams: int = 400) -> Column:
        """Return a struct of ``lang``, ``score`` and ``margin`` based on the top ``n_grams`` n-grams of the full text.

        The distance is the sum of rank differences, with the profile size as the penalty for an n-gram missing from the
        language. The score is ``1 - distance / max_distance``, and the margin is its lead over the second-best language.
        Ties are broken by language name. The result is ``und`` with a score of 0 if the text is null or contains no
        letters, or if no languages were fitted.
        """

        def identify_language(texts: pa.Array) -> pa.Array:
            code_points, offsets, letter_mask = _to_normalized_code_points(texts)
            predictions = [
                (
                    self._closest(code_points[start : stop + 1], n_grams)
                    if has_letter and self.languages
                    else _UNDETERMINED_RESULT
                )
                for start, stop, has_letter in zip(offsets, offsets[1:], letter_mask)
            ]
            languages, scores, margins = zip(*predictions)
            return to_struct_array(
                lang=languages,
                score=np.array(scores, float),
                margin=np.array(margins, float),
            )

        return text_udf(identify_language, "lang string, score double, margin double")(
            text
        )

    def _closest(
        self, code_points: np.ndarray, n_grams: int
    ) -> tuple[str, float, float]:
        grams, counts = _count_ngrams(code_points)
        profile = grams[
            np.argsort(-counts, kind="stable")[: min(n_grams, self.profile_size)]
        ]
        gram_indices = np.minimum(
            np.searchsorted(self.grams, profile), len(self.grams) - 1
        )
        ranks = self.ranks[gram_indices].T
        is_known = (ranks >= 0) & (self.grams[gram_indices] == profile)
        distances = np.where(
            is_known, np.abs(ranks - np.arange(len(profile))), self.profile_size
        ).sum(axis=1)
        scores = np.sort(
            np.append(1 - distances / (len(profile) * self.profile_size), 0)
        )
        return self.languages[distances.argmin()], scores[-1], scores[-1] - scores[-2]


def top_ngrams_per_language(
    counts_df: DataFrame, top_k: int, n_salts: int = 256
) -> DataFrame:
    """Return the ``top_k`` rows per ``lang`` by descending count ``n`` and then ``gram``, with a 1-based ``rank``.

    A large script can have billions of n-grams. To avoid skew, they are first ranked within ``n_salts`` salted
    partitions, so the task that ranks a language only receives the top rows of each.
    """
    for partition_keys in (f"lang, pmod(xxhash64(gram), {n_salts})", "lang"):
        rank = F.expr(
            f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY n DESC, gram)"
        )
        counts_df = counts_df.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    return counts_df


def _to_normalized_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, their offsets, and a mask of the texts that contain a letter.

    Each text is delimited by word boundaries, and the offsets point at those delimiters. Letters are lowercased,
    combining marks are kept, and every other character becomes a word boundary.
    """
    joined = " ".join(["", *texts.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    char_map = np.full(code_points.max() + 1, _WORD_BOUNDARY, np.int32)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for char in map(chr, np.flatnonzero(np.bincount(code_points))):
        if unicodedata.category(char)[0] in "LM":
            char_map[ord(char)], is_letter[ord(char)] = (
                ord(char.lower()[0]),
                char.isalpha(),
            )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return (
        char_map[code_points],
        offsets,
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]),
    )


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, each packed into one integer, and their counts.

    ``code_points`` must end with a word boundary.
    """
    partial_counts = []
    for start in range(0, len(code_points) - 1, _COUNTED_AT_ONCE):
        unigrams = code_points[start : start + _COUNTED_AT_ONCE + 2].astype(np.int64)
        bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
        in_word = unigrams != _WORD_BOUNDARY
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
        grams_and_masks = (
            (unigrams, in_word),
            (bigrams, in_word[:-1] | in_word[1:]),
            (trigrams, in_word[1:-1]),
        )
        grams = np.concatenate(
            [
                grams[:_COUNTED_AT_ONCE][mask[:_COUNTED_AT_ONCE]]
                for grams, mask in grams_and_masks
            ]
        )
        partial_counts.append(np.unique(grams, return_counts=True))
    if len(partial_counts) == 1:
        return partial_counts[0]
    all_grams, all_counts = map(np.concatenate, zip(*partial_counts))
    grams, inverse = np.unique(all_grams, return_inverse=True)
    return grams, np.bincount(inverse, all_counts).astype(np.int64)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        for language in batch["lang"].unique():
            grams, counts = _count_ngrams(
                _to_normalized_code_points(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )[0]
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(grams)), "gram": grams, "n": counts}
            )
