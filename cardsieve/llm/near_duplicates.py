"""Near-duplicate document detection using the Jaccard similarity of word shingles.

1. Compute a HyperMinHash sketch per document and deduplicate documents with identical shingle sets.
2. Apply LSH banding to the registers so that similar sketches share buckets.
3. Within each bucket, link likely pairs using collision-corrected estimates to form candidate clusters.
4. Shuffle each candidate's full shingle set once, by cluster, and verify the links with exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm import hyperminhash
from cardsieve.llm.components import connected_components
from cardsieve.llm.spanning import MatchFn, spanning_links
from cardsieve.llm.tasks import select_id_and_text, to_struct_array, text_udf
from cardsieve.llm.words import (
    TokenizedTexts,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from cardsieve.operators.joins import LookupTable, join_lookups
from cardsieve.sources.workspace import materialize


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and ``kept`` for each row.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words yields
    one shingle; a null, empty or blank text yields none and is never linked. Two documents are linked if the Jaccard
    similarity of their full sets of 64-bit shingle hashes is at least ``threshold``. LSH banding has a false negative
    rate of about 1 in 10,000 at the threshold, and a much lower one for more similar pairs.

    Rows with the same id are treated as one document with the links of all its texts, and every such row is returned.
    Rows with a null id are dropped. ``tile_rows`` limits the work per task and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    sketches = materialize(_build_sketches(texts, shingle_words))
    unique_sets = materialize(_deduplicate_shingle_sets(sketches, threshold))

    shared_buckets = materialize(_find_shared_buckets(unique_sets, threshold_ratio))
    bucketed = unique_sets.join(shared_buckets, "doc_id").selectExpr(
        "explode(groups) AS group",
        "doc_id",
        "centrality",
        "n_shingles",
        "registers AS payload",
    )
    clusters = connected_components(
        spanning_links(bucketed, partial(_make_sketch_matcher, threshold), tile_rows)
    )
    candidates = clusters.toDF("doc_id", "group").join(
        shared_buckets.select("doc_id", "centrality"), "doc_id"
    )
    candidate_sets = _with_shingle_sets(
        _join_candidate_texts(candidates, texts, sketches), shingle_words
    )
    verified_links = spanning_links(
        candidate_sets, partial(_make_exact_matcher, threshold_ratio), tile_rows
    )

    lookup = LookupTable.measured(
        unique_sets.filter("is_copied").selectExpr("digest", "doc_id AS first_id"),
        ["digest"],
    )
    duplicate_links = join_lookups(
        sketches.select("doc_id", "digest"), lookup, spread_by="doc_id"
    ).select("doc_id", "first_id")
    components = connected_components(verified_links.union(duplicate_links)).toDF(
        "doc_id", "component_id"
    )
    return (
        sketches.join(components, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def without_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    If several rows share a kept id, only the one with the longest text is returned; ties go to the greatest row when
    cast to a string. Texts are not shuffled if the set of ids to drop is small enough to broadcast.
    """
    id_counts = (
        near_duplicates(docs, threshold, shingle_words)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = LookupTable.measured(
        id_counts.filter("NOT kept OR count > 1").drop("count"), ["doc_id"]
    )
    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row").filter(
        "doc_id IS NOT NULL"
    )
    unique_rows = rows.join(duplicate_ids.hinted(), "doc_id", "left_anti")
    if duplicate_ids.table.filter("kept").isEmpty():
        return unique_rows.select("row.*")
    repeated_id_rows = rows.join(
        duplicate_ids.hinted().filter("kept"), "doc_id", "left_semi"
    )
    longest_text_row = F.expr("max_by(row, struct(length(row.text), string(row)))")
    return unique_rows.union(
        repeated_id_rows.groupBy("doc_id").agg(longest_text_row)
    ).select("row.*")


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)

    # Zero-pad each text so that a short text yields one shingle and no shingle crosses into the next text.
    starts = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(shingle_words):
        hashes = splitmix64(hashes ^ padded[position : position + len(hashes)])
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def _build_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(text_batch: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(text_batch, shingle_words)
        return to_struct_array(
            n_shingles=[len(hashes) for hashes in shingle_sets],
            digest=[xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            registers=[
                row.tobytes() for row in hyperminhash.compute_sketches(shingle_sets)
            ],
        )

    sketch_col = text_udf(
        sketch_batch, "n_shingles bigint, digest binary, registers binary"
    )("text")
    return texts.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _deduplicate_shingle_sets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its minimum ``doc_id`` and its LSH band keys."""
    band_width = hyperminhash.choose_band_width(threshold)

    @F.arrow_udf("array<bigint>")
    def band_keys_udf(registers: pa.Array) -> pa.Array:
        keys = hyperminhash.compute_band_keys(
            hyperminhash.deserialize_sketches(registers.to_pylist()), band_width
        )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )

    grouped = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "registers"
    )
    unique_sets = grouped.agg(
        F.min("doc_id").alias("doc_id"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_copied"),
    )
    return unique_sets.withColumn("bands", band_keys_udf("registers"))


def _find_shared_buckets(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return each document's shared LSH buckets (``groups``) and the sum of their sizes (``centrality``).

    A group id is a hash of its members, so documents that collide in many bands are compared once. Sets so small that
    one extra shingle puts the similarity below the threshold ``share`` can only match exactly, and are skipped.
    """
    min_size_filter = (
        f"n_shingles * {share.denominator} >= (n_shingles + 1) * {share.numerator}"
    )
    doc_bands = sets.filter(min_size_filter).select(
        "doc_id", F.explode("bands").alias("band")
    )
    buckets = doc_bands.groupBy("band").agg(
        F.count("*").alias("size"),
        F.expr("xxhash64(min(doc_id), bit_xor(xxhash64(doc_id))) AS group"),
    )
    members = join_lookups(
        doc_bands,
        LookupTable.measured(buckets.filter("size > 1"), ["band"]),
        spread_by="doc_id",
    )
    return members.groupBy("doc_id").agg(
        F.collect_set("group").alias("groups"), F.sum("size").alias("centrality")
    )


def _join_candidate_texts(
    candidates: DataFrame, texts: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Join candidates to their texts and drop duplicate rows, which share an id and would all land in one tile.

    Deduplication shuffles the texts, so ``sketches`` is checked for duplicate ids first.
    """
    candidate_lookup = LookupTable.measured(candidates, ["doc_id"]).hinted()
    candidate_texts = texts.join(candidate_lookup, "doc_id").filter(
        F.col("text").rlike(r"\S")
    )
    duplicate_ids = (
        sketches.join(candidate_lookup, "doc_id", "left_semi")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    return candidate_texts if duplicate_ids.isEmpty() else candidate_texts.distinct()


def _with_shingle_sets(candidates: DataFrame, shingle_words: int) -> DataFrame:
    """Recompute the candidates' shingle sets, which is cheaper than storing the sets of all documents."""

    def shingle_batch(text_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashes.tobytes()
                for hashes in compute_shingle_sets(text_batch, shingle_words)
            ]
        )

    sets = candidates.select(
        "group",
        "doc_id",
        "centrality",
        text_udf(shingle_batch, "binary")("text").alias("payload"),
    )
    return sets.withColumn("n_shingles", F.expr("length(payload) DIV 8"))


def _make_sketch_matcher(
    threshold: float, sketches: Sequence[bytes], sizes: np.ndarray
) -> MatchFn:
    registers = hyperminhash.deserialize_sketches(sketches)
    cutoff = hyperminhash.min_jaccard_estimate(threshold)

    def matches(row: int, others: np.ndarray) -> np.ndarray:
        return (
            hyperminhash.estimate_jaccard(
                registers[row], sizes[row], registers[others], sizes[others]
            )
            >= cutoff
        )

    return matches


def _make_exact_matcher(
    share: Fraction, sets: Sequence[bytes], sizes: np.ndarray
) -> MatchFn:
    shingles, codes = np.unique(
        np.frombuffer(b"".join(sets), np.uint64), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)

    def matches(row: int, others: np.ndarray) -> np.ndarray:
        in_row = np.zeros(len(shingles), bool)
        in_row[codes[offsets[row] : offsets[row + 1]]] = True
        intersection = np.add.reduceat(in_row[codes], offsets[:-1], dtype=np.int64)[
            others
        ]
        return (
            intersection * share.denominator
            >= (sizes[row] + sizes[others] - intersection) * share.numerator
        )

    return matches
