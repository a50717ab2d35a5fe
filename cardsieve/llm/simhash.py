"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted block tables (Manku et al., 2007).

Uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sqltext import quoted
from cardsieve.llm.cells import CELL_COLUMNS, TILE_COLUMN, replicate_to_cells
from cardsieve.operators.joins import LookupTable, join_lookups
from cardsieve.sources.workspace import checkpoint, materialize

N_BITS = 64
_MIN_COMMON_TERM_SHARE = 2**-14

# Bucket keys are sized so that about 2**3 unrelated fingerprints share a bucket.
_BUCKET_BITS = 3
_MAX_TABLES = 64


def _distinct_words(text_col: str) -> Column:
    """Return the distinct lowercase words of a text. Always includes the empty string, so that no row is dropped."""
    return F.expr(
        rf"array_distinct(split(' ' || lower(coalesce(string({quoted(text_col)}), '')), r'\s+'))"
    )


@dataclass(frozen=True)
class SimHasher:
    """A fitted SimHash model: the ``weight`` of each common ``term``, and a default weight for all other terms.

    Fingerprints are only comparable if they come from the same model.
    """

    common_terms: DataFrame
    rare_weight: int

    @classmethod
    def fit(cls, docs: DataFrame, n_common_terms: int = 1 << 16) -> SimHasher:
        """Compute inverse document frequency (IDF) weights over all rows, as integer quarter bits of at least 1.

        Weights are capped for terms outside the ``n_common_terms`` most frequent, or in fewer than 1 in 16,384
        documents. This stops a typo from dominating a fingerprint and bounds the size of the broadcast table.
        """
        words_df = docs.select(
            F.explode_outer(_distinct_words("text")).alias("word")
        ).filter("word != ''")
        doc_freq_df = words_df.groupBy(F.xxhash64("word").alias("term")).count()
        n_docs = docs.count()
        frequent_df = doc_freq_df.filter(
            F.col("count") >= n_docs * _MIN_COMMON_TERM_SHARE
        )
        top_terms_df = frequent_df.orderBy(F.desc("count"), "term").limit(
            n_common_terms
        )
        weights_df = checkpoint(
            top_terms_df.selectExpr(
                "term", f"ceil(4 * log2({n_docs + 1} / count)) AS weight"
            )
        )
        return cls(weights_df, weights_df.agg(F.max("weight")).first()[0] or 1)

    def fingerprints(
        self,
        docs: DataFrame,
        key_cols: tuple[str, ...] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Return ``key_cols`` and a 64-bit ``fingerprint`` for each distinct combination of keys and text.

        Each distinct word adds its weight to the bits set in its hash and subtracts it from the others. Ties resolve
        to 0, so null, empty or blank text has fingerprint 0. Duplicate rows collapse into one, and null keys are
        treated like any other. Weights are aggregated map-side, so only partial sums are shuffled.
        """
        aliases = [f"key_{key_idx}" for key_idx in range(len(key_cols))]
        text_hash = F.expr(f"xxhash64(coalesce(string({quoted(text_col)}), ''))")
        texts_df = docs.select(
            *map(quoted, key_cols), text_hash, _distinct_words(text_col)
        ).toDF(*aliases, "text_hash", "words")
        words_df = texts_df.select(
            *aliases, "text_hash", F.explode_outer("words").alias("word")
        )
        terms_df = words_df.withColumn("term", F.xxhash64("word")).join(
            F.broadcast(self.common_terms), "term", "left"
        )
        weighted_df = terms_df.withColumn(
            "weight", F.expr(f"if(word = '', 0, coalesce(weight, {self.rare_weight}))")
        )

        # A bit's signed sum is positive if the terms with that bit set hold more than half of the total weight.
        set_bit_sums = (
            f"sum(weight & shiftright(shiftleft(term, {63 - bit}), 63))"
            for bit in range(N_BITS)
        )
        bit_exprs = (
            f"shiftleft(bigint(2 * {bit_sum} > sum(weight)), {bit})"
            for bit, bit_sum in enumerate(set_bit_sums)
        )
        fingerprint = F.expr(
            f"aggregate(array({', '.join(bit_exprs)}), 0L, (bits, bit) -> bits | bit)"
        )
        return (
            weighted_df.groupBy(*aliases, "text_hash")
            .agg(fingerprint)
            .drop("text_hash")
            .toDF(*key_cols, "fingerprint")
        )


def hamming_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    left, right = (
        F.col(column) if isinstance(column, str) else column
        for column in (fingerprint, other)
    )
    return 1 - F.bit_count(left.bitwiseXOR(right)) / N_BITS


def find_near_fingerprint_pairs(
    fingerprints_df: DataFrame, radius: int = 3, tile_rows: int = 256
) -> DataFrame:
    """Return all pairs of distinct fingerprints within Hamming distance ``radius``.

    Each pair appears once, as ``fingerprint < other`` with its ``distance``. Pairs are not expanded to documents:
    a fingerprint represents all documents that share it. Null fingerprints are ignored.
    """
    neighbours_df = _find_neighbours(
        _group_by_fingerprint(fingerprints_df), radius, tile_rows
    )
    pairs_df = neighbours_df.selectExpr(
        "fingerprint", "explode(neighbours.fingerprint) AS other"
    ).filter("fingerprint < other")
    return pairs_df.withColumn("distance", F.expr("bit_count(fingerprint ^ other)"))


def with_near_counts(
    fingerprints_df: DataFrame, radius: int = 3, tile_rows: int = 256
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id``, the minimum ID in range.

    The search is exact, and the minimum includes the row's own ID. Null fingerprints have no neighbours. Existing
    columns with either name are overwritten. ``fingerprints_df`` is read more than once, so pass a materialized table.
    """
    groups_df = _group_by_fingerprint(fingerprints_df)
    neighbour_stats_df = _find_neighbours(groups_df, radius, tile_rows).selectExpr(
        "fingerprint",
        "aggregate(neighbours.n_docs, 0L, (a, b) -> a + b)",
        "array_min(neighbours.first_id)",
    )
    within_radius = groups_df.union(neighbour_stats_df).groupBy("fingerprint")
    totals_df = within_radius.agg(
        F.expr("sum(n_docs) - 1 AS n"), F.min("first_id").alias("id")
    )
    keyed_df = fingerprints_df.selectExpr("doc_id", "fingerprint", "struct(*) AS row")
    joined_df = join_lookups(
        keyed_df,
        LookupTable.measured(totals_df.filter("n > 0"), ["fingerprint"]),
        how="left",
        spread_by="doc_id",
    )
    row = F.col("row").withField("n_near", F.expr("coalesce(n, 0)"))
    return joined_df.select(
        row.withField("first_near_id", F.coalesce("id", "doc_id")).alias("row")
    ).select("row.*")


def build_table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return the bit mask that selects each table's bucket key, as a signed 64-bit integer.

    Fingerprints are split into blocks. Two within ``radius`` differ in at most that many blocks, so with one table per
    combination of the remaining blocks, they collide in at least one table. Masking those blocks is equivalent to
    permuting them to the front. More blocks give longer keys but more tables; the resulting pairs are the same.
    """
    if not 0 <= radius < N_BITS:
        raise ValueError(f"the radius must be from 0 to {N_BITS - 1}")
    n_blocks, target_key_bits = (
        radius + 1,
        math.log2(max(n_fingerprints, 1)) - _BUCKET_BITS,
    )
    while (
        N_BITS * (1 - radius / n_blocks) < target_key_bits
        and math.comb(n_blocks + 1, radius) <= _MAX_TABLES
    ):
        n_blocks += 1
    boundaries = [N_BITS * block_idx // n_blocks for block_idx in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return [
        (sum(key_blocks) + 2**63) % 2**64 - 2**63
        for key_blocks in combinations(block_masks, n_blocks - radius)
    ]


def _group_by_fingerprint(fingerprints_df: DataFrame) -> DataFrame:
    grouped = fingerprints_df.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    return materialize(
        grouped.agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id"))
    )


def _find_neighbours(groups_df: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return arrays of ``neighbours`` per ``fingerprint``. A pair is only emitted by the first table it collides in."""
    masks_sql = f"array({', '.join(f'{mask}L' for mask in build_table_masks(radius, groups_df.count()))})"
    entries_df = groups_df.selectExpr(
        "*", f"posexplode({masks_sql}) AS (table_no, mask)"
    )
    keyed_df = entries_df.withColumn("key", F.expr("fingerprint & mask")).drop("mask")
    cells_df = (
        replicate_to_cells(keyed_df, ["table_no", "key"], "fingerprint", tile_rows)
        .groupBy("table_no", "key", *CELL_COLUMNS)
        .agg(
            F.collect_list(
                F.struct("fingerprint", "n_docs", "first_id", TILE_COLUMN)
            ).alias("members")
        )
    )
    xor_sql = "(own.fingerprint ^ other.fingerprint)"
    is_neighbour_sql = f"""
        bit_count({xor_sql}) BETWEEN 1 AND {radius}
        AND ({CELL_COLUMNS[0]} = {CELL_COLUMNS[1]} OR own.{TILE_COLUMN} != other.{TILE_COLUMN})
        AND NOT exists(slice({masks_sql}, 1, table_no), mask -> {xor_sql} & mask = 0)"""
    neighbours_sql = f"filter(members, other -> {is_neighbour_sql}) AS neighbours"
    adjacency_sql = (
        f"transform(members, own -> struct(own.fingerprint, {neighbours_sql}))"
    )
    inline_sql = f"inline(filter({adjacency_sql}, list -> size(list.neighbours) > 0)) AS (fingerprint, neighbours)"
    return cells_df.filter("size(members) > 1").selectExpr(inline_sql)
