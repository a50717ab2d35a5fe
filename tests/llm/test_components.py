from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from cardsieve.llm.cells import replicate_to_cells
from cardsieve.llm.components import connected_components
from tests.llm.corpus import least_reachable


def components(spark, edges):
    return dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )


def test_assigns_min_id_to_components_of_shuffled_chain_and_random_graph(spark):
    rng = Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(200, 500), 2) for _ in range(160)),
    ]
    assert components(spark, edges) == least_reachable(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_star_graph_with_duplicate_edges_self_loops_and_nulls(spark):
    edges = [(999, leaf) for leaf in range(-5, 300)] * 2 + [
        (1000, 1000),
        (None, 1001),
        (None, None),
    ]
    assert components(spark, edges) == dict.fromkeys([*range(-5, 300), 999], -5)


def test_skewed_key_splits_into_small_cells_covering_each_pair_once_unless_both_settled(
    spark,
):
    df = spark.range(150).selectExpr(
        "id", "if(id < 120, NULL, id % 3) AS key", "id < 60 AS done"
    )
    cells = defaultdict(list)
    for row in replicate_to_cells(
        df, ["key"], "id", tile_size=20, settled="done"
    ).collect():
        cells[row.key, row.low_tile, row.high_tile].append(row)
    pair_counts = Counter(
        (left.id, right.id)
        for (_, low_tile, high_tile), cell in cells.items()
        for left, right in combinations(sorted(cell), 2)
        if low_tile == high_tile or left.tile != right.tile
    )
    all_pairs = combinations(df.collect(), 2)
    assert pair_counts == Counter(
        (a.id, b.id) for a, b in all_pairs if a.key == b.key and not (a.done and b.done)
    )
    assert max(map(len, cells.values())) < 60
