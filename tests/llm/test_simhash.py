import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from cardsieve.llm.simhash import (
    SimHasher,
    find_near_fingerprint_pairs,
    build_table_masks,
    with_near_counts,
)
from tests.building import get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, replace_words


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprints(rows):
    term_sets = [set((text or "").lower().encode().split()) for _, text in rows]
    doc_frequencies = Counter(term for doc_terms in term_sets for term in doc_terms)
    fingerprints = {}
    for row, doc_terms in zip(rows, term_sets):
        votes = [0] * 64
        for term in doc_terms:
            weight = math.ceil(4 * math.log2((len(rows) + 1) / doc_frequencies[term]))
            term_hash = xxhash.xxh64_intdigest(term, seed=42)
            votes = [
                vote + (weight if term_hash >> bit & 1 else -weight)
                for bit, vote in enumerate(votes)
            ]
        fingerprints[row] = to_signed_int64(
            sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)
        )
    return Counter(
        (doc_id, fingerprint) for (doc_id, _), fingerprint in fingerprints.items()
    )


def test_edge_case_fingerprints_match_reference(odd_docs, capsys):
    fingerprints_df = SimHasher.fit(odd_docs).fingerprints(odd_docs)
    assert Counter(map(tuple, fingerprints_df.collect())) == reference_fingerprints(
        EDGE_CASE_ROWS
    )
    assert "Python" not in get_physical_plan(fingerprints_df, capsys)


def test_hamming_distance_is_small_for_near_duplicates_and_large_for_unrelated_texts(
    spark,
):
    docs_df = documents(
        spark,
        [
            (-1, replace_words(generate_text(0, 2000), 7)),
            *((i, generate_text(i, 2000)) for i in range(20)),
        ],
    )
    fingerprints = dict(SimHasher.fit(docs_df).fingerprints(docs_df).collect())
    assert hamming_distance(fingerprints[-1], fingerprints[0]) <= 3
    assert (
        min(hamming_distance(fingerprints[0], fingerprints[i]) for i in range(1, 20))
        > 15
    )


@pytest.mark.parametrize("radius", [0, 3])
@pytest.mark.usefixtures("without_broadcasts")
def test_near_pairs_and_counts_match_brute_force_with_skewed_buckets(spark, radius):
    rng = Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(300)
    )
    fingerprints = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    rows = [
        *((doc_id, bits, "x") for doc_id, bits in enumerate(fingerprints)),
        (300, None, "x"),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint, n_near string")

    expected_pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(a, b) <= radius
    ]
    assert (
        sorted(find_near_fingerprint_pairs(df, radius, tile_rows=8).collect())
        == expected_pairs
    )
    neighbour_ids = [
        [
            i
            for i, other in enumerate(fingerprints)
            if hamming_distance(bits, other) <= radius
        ]
        for bits in fingerprints
    ]
    expected_counts = [
        (doc_id, fingerprints[doc_id], len(ids) - 1, ids[0])
        for doc_id, ids in enumerate(neighbour_ids)
    ]
    assert sorted(with_near_counts(df, radius, tile_rows=8).collect()) == [
        *expected_counts,
        (300, None, 0, 300),
    ]


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**10])
def test_any_three_bit_flips_leave_at_least_one_table_key_unchanged(n_fingerprints):
    masks = build_table_masks(3, n_fingerprints)
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )
    assert n_fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 16


def test_empty_input_returns_no_rows(no_docs):
    assert (
        with_near_counts(SimHasher.fit(no_docs).fingerprints(no_docs)).collect() == []
    )
