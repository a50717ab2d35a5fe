import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from cardsieve.llm.packing import SumOfSquaresPacker, pack_stream, split_documents
from cardsieve.llm.token_matrices import best_fit_decreasing
from tests.llm.corpus import EDGE_CASE_ROWS


def make_random_chunks(n_documents, capacity):
    rng = Random(capacity)
    return list(
        split_documents(
            (
                (doc_id, np.arange(rng.randint(1, capacity + 5)))
                for doc_id in range(n_documents)
            ),
            capacity,
        )
    )


def fill(window):
    return sum(len(chunk.ids) for chunk in window)


def token_positions(doc_id, start, token_ids):
    return [
        (doc_id, position, int(token))
        for position, token in enumerate(token_ids, start)
    ]


def test_chunk_placement_minimizes_sum_of_squared_counts():
    packer, level_counts = SumOfSquaresPacker(20), Counter()

    def simulate_placement(level, length):
        counts = level_counts - Counter([level]) + Counter([level + length])
        del counts[20]
        return counts

    for chunk in make_random_chunks(500, 20):
        length = len(chunk.ids)
        candidate_levels = sorted(
            (level for level in (0, *level_counts) if level + length <= 20),
            reverse=True,
        )
        best_level = min(
            candidate_levels,
            key=lambda level: sum(
                count**2 for count in simulate_placement(level, length).values()
            ),
        )
        assert (packer.place(chunk) is not None) == (best_level + length == 20)
        level_counts = simulate_placement(best_level, length)
        assert Counter(map(fill, packer.open_windows())) == level_counts


@pytest.mark.parametrize("top_up", [False, True])
def test_pack_stream_preserves_tokens_and_top_up_leaves_at_most_one_partial_window(
    top_up,
):
    chunks = make_random_chunks(300, 64)
    windows = list(pack_stream(chunks, 64, top_up))
    packed = [chunk for window in windows for chunk in window]
    before, after = (
        [
            token
            for c in chunk_list
            for token in token_positions(c.doc_id, c.start, c.ids)
        ]
        for chunk_list in (chunks, packed)
    )
    assert sorted(after) == before and max(map(fill, windows)) == 64
    assert (
        sum(fill(window) < 64 for window in windows) <= 1
        if top_up
        else len(packed) == len(chunks)
    )


@pytest.mark.parametrize("width", [1, 31, 32, 100])
def test_segment_tree_best_fit_matches_linear_scan(width):
    chunks = make_random_chunks(400, width)
    fill_levels = []
    for length in sorted((len(chunk.ids) for chunk in chunks), reverse=True):
        best_level = max(
            (level for level in fill_levels if level + length <= width), default=0
        )
        if best_level:
            fill_levels.remove(best_level)
        fill_levels.append(best_level + length)
    assert sorted(map(fill, best_fit_decreasing(chunks, width))) == sorted(fill_levels)
