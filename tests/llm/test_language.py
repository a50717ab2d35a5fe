import re
from collections import Counter

import numpy as np
import pytest

from cardsieve.llm import language
from cardsieve.llm.language import LanguageProfiles, top_ngrams_per_language
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": ("ka", "lo", "mi", "ren", "tu"),
    "south": ("zé", "ush", "qua", "mi", "ïo"),
}


def build_ngram_profile(text, size):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (generate_text(seed, 50, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in (1, 1, 2)
    ]
    rows += [(None, "north"), ("123", "mute"), ("ignored", None)]
    return spark.createDataFrame(rows, "text string, lang string")


def test_predictions_match_reference_out_of_place_distance(spark, samples):
    texts = {
        lang: " ".join(row.text or "" for row in samples.collect() if row.lang == lang)
        for lang in SYLLABLES
    }
    lang_profiles = {
        lang: build_ngram_profile(text, 60) for lang, text in texts.items()
    }
    queries = [
        generate_text(i, i, syllables).title() + "7,x"
        for syllables in SYLLABLES.values()
        for i in range(1, 15)
    ]
    prediction_col = LanguageProfiles.fit(samples, profile_size=60).identify(
        "value", n_grams=30
    )
    for text, prediction in (
        spark.createDataFrame(queries, "string")
        .select("value", prediction_col)
        .collect()
    ):
        text_profile = build_ngram_profile(text, 30)
        scores = {
            lang: 1
            - np.mean(
                [
                    abs(ranks[ngram] - rank) / 60 if ngram in ranks else 1
                    for ngram, rank in text_profile.items()
                ]
            )
            for lang, ranks in lang_profiles.items()
        }
        assert prediction.lang == max(scores, key=scores.get)
        assert (prediction.score, prediction.margin) == pytest.approx(
            (max(scores.values()), np.ptp(list(scores.values())))
        )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    code_points = np.array([ord(char) for char in f" {generate_text(0, 200)} "])
    expected = language._count_ngrams(code_points)
    monkeypatch.setattr(language, "_COUNTED_AT_ONCE", 7)
    np.testing.assert_array_equal(language._count_ngrams(code_points), expected)


def test_only_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    spark, samples, odd_docs
):
    prediction_col = LanguageProfiles.fit(samples).identify("text")
    rows = odd_docs.select("doc_id", prediction_col).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= prediction.score <= 1 for _, prediction in rows
    )
    assert {doc_id for doc_id, prediction in rows if prediction.lang == "und"} == {
        1,
        2,
        3,
        -7,
    }
    assert spark.sql("SELECT '東京' AS text").select(prediction_col).first()[0] == (
        "north",
        0,
        0,
    )


def test_empty_training_set_predicts_undetermined_and_empty_input_returns_no_rows(
    samples, odd_docs, no_docs
):
    prediction_col = LanguageProfiles.fit(samples.limit(0)).identify("text")
    assert odd_docs.select(prediction_col).distinct().collect() == [(("und", 0, 0),)]
    assert no_docs.select(prediction_col).collect() == []


def test_salted_ranking_matches_global_sort(spark):
    counts_df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, 'rare', 'usual') AS lang", "id AS gram", "id * id % 37 AS n"
    )
    sorted_rows = sorted(counts_df.collect(), key=lambda row: (-row.n, row.gram))
    top_rows_per_lang = (
        [row for row in sorted_rows if row.lang == lang][:20]
        for lang in ("rare", "usual")
    )
    expected = [
        (*row, rank) for rows in top_rows_per_lang for rank, row in enumerate(rows, 1)
    ]
    assert (
        top_ngrams_per_language(counts_df, 20, n_salts=4)
        .orderBy("lang", "rank")
        .collect()
        == expected
    )
