import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from cardsieve.llm import hyperminhash
from cardsieve.llm.near_duplicates import near_duplicates, without_near_duplicates
from cardsieve.llm.spanning import spanning_links
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    least_reachable,
    generate_text,
    replace_words,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows, threshold_pct):
    doc_shingles = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    inverted_index = defaultdict(list)
    for row_idx, (_, shingle_set) in enumerate(doc_shingles):
        for shingle in shingle_set:
            inverted_index[shingle].append(row_idx)
    overlaps = Counter(
        pair
        for row_indices in inverted_index.values()
        for pair in combinations(row_indices, 2)
    )
    edges = [
        (doc_shingles[a][0], doc_shingles[b][0])
        for (a, b), n_shared in overlaps.items()
        if 100 * n_shared
        >= threshold_pct
        * (len(doc_shingles[a][1]) + len(doc_shingles[b][1]) - n_shared)
    ]
    component_ids = least_reachable(dict(doc_shingles), edges)
    return sorted(
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    )


def test_matches_brute_force_on_edge_cases_short_texts_and_exact_threshold(spark):
    words = [f"w{i}" for i in range(24)]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (20 + i, " ".join(doc_words))
            for i, doc_words in enumerate((words, words[:21], words[4:]))
        ),
        *(
            (30 + i, text)
            for i, text in enumerate(
                ("Two  words", "two WORDS\n", "two words more", "É", "é", "")
            )
        ),
    ]
    result = sorted(near_duplicates(documents(spark, rows), 0.85).collect())
    assert result == brute_force_near_duplicates(rows, 85)
    assert [row.doc_id for row in result if not row.kept] == [5, 21, 31]


@pytest.mark.usefixtures("without_broadcasts")
def test_no_missed_matches_in_skewed_groups_or_false_matches_from_shared_passage(spark):
    rng = Random(1)
    base_text = generate_text("base", 130)
    passage = generate_text("passage", 60)
    texts = [
        replace_words(base_text, *rng.sample(range(130), rng.randint(1, 4)))
        for _ in range(150)
    ]
    texts += [f"{passage} {generate_text(seed, 12)}" for seed in range(60)] + [
        generate_text("copy", 50)
    ] * 100
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert sorted(
        near_duplicates(documents(spark, rows), 0.8, tile_rows=16).collect()
    ) == brute_force_near_duplicates(rows, 80)


def test_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    deduplicated_df = without_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -7,
        1,
        2,
        3,
        4,
        6,
        9,
        2**62,
    ]


def test_keeps_longest_text_per_id_with_non_orderable_columns(spark):
    docs = documents(spark, [(1, "z"), (1, "a longer text"), (1, None)]).selectExpr(
        "*", "map('of', text) AS facts"
    )
    assert without_near_duplicates(docs).select("doc_id", "facts").collect() == [
        (1, {"of": "a longer text"})
    ]


def test_exact_duplicates_are_verified_once(spark, monkeypatch):
    text = generate_text("repeated", 200)
    member_counts = []
    rows = [(1, replace_words(text, 100)), *[(2, text)] * 300]

    def spy_spanning_links(members_df, *args):
        member_counts.append(members_df.count())
        return spanning_links(members_df, *args)

    monkeypatch.setattr(
        "cardsieve.llm.near_duplicates.spanning_links", spy_spanning_links
    )
    assert Counter(
        row.component_id for row in near_duplicates(documents(spark, rows)).collect()
    ) == {1: 301}
    assert member_counts == [2, 2]


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("size", [30, 1000, 100_000])
def test_jaccard_estimates_are_unbiased_and_collision_count_matches_expectation(size):
    rng = np.random.default_rng(size)
    estimates = []
    collisions = 0
    for _ in range(100):
        hashes = rng.integers(0, 2**64, 2 * size, dtype=np.uint64)
        starts = (0, size // 5, size)
        sketch, *other_sketches = hyperminhash.compute_sketches(
            [np.sort(hashes[start : start + size]) for start in starts]
        )
        estimates.append(
            hyperminhash.estimate_jaccard(
                sketch, size, np.array(other_sketches), np.array([size, size])
            )
        )
        collisions += np.count_nonzero((sketch == other_sketches[1]) & (sketch > 0))
    assert np.mean(estimates, axis=0) == pytest.approx([2 / 3, 0], abs=0.01)
    expected = 100 * hyperminhash.expected_collisions(size, np.array([size]))[0]
    assert abs(collisions - expected) < 1 + 4 * expected**0.5
