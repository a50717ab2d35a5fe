"""Write token IDs as binary matrices for training, packed with best-fit decreasing (Ding et al., 2024).

The output is a Parquet directory with one row per sequence, written with Spark's commit protocol:

- ``input_ids``: ``width`` little-endian unsigned token IDs, padded; 16 bits each if the IDs fit, otherwise 32.
- ``position_ids``: ``width`` 16-bit positions, which reset to 0 at each segment and are 0 in the padding.
- ``cu_seqlens``: cumulative segment lengths starting at 0, as expected by attention kernels for packed sequences.
- ``doc_ids``, ``doc_starts``: each segment's document ID and its token offset within that document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.llm.packing import (
    Piece,
    Window,
    assign_sequence_ids,
    split_documents,
    sort_partitions_by_content,
)
from cardsieve.llm.tasks import broadcast_value
from cardsieve.llm.tokenizer import WordTokenizer
from cardsieve.llm.words import lengths_to_offsets

_SEQUENCES_SCHEMA = (
    "sequence_id bigint, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>"
)
_SEQUENCES_PER_BATCH = 256


class CapacityTree:
    """A segment tree over remaining capacities. Each node records whether any sequence has a capacity in its range."""

    def __init__(self, width: int) -> None:
        self._first_leaf = 1 << width.bit_length()
        self._occupied = [False] * (2 * self._first_leaf)

    def mark(self, capacity: int, occupied: bool) -> None:
        node = self._first_leaf + capacity
        while node and self._occupied[node] != occupied:
            self._occupied[node] = occupied
            occupied = occupied or self._occupied[node ^ 1]
            node = node // 2

    def least_from(self, length: int) -> int | None:
        """Return the smallest marked capacity of at least ``length``, or None. Runs in logarithmic time."""
        node = self._first_leaf + length
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        return node - self._first_leaf


def best_fit_decreasing(segments: Sequence[Piece], width: int) -> list[Window]:
    """Pack segments, longest first, into the sequence with the least capacity that fits. Ties keep input order."""
    sequences = []
    by_capacity = defaultdict(list)
    tree = CapacityTree(width)
    for segment in sorted(segments, key=lambda segment: -len(segment.ids)):
        capacity = tree.least_from(len(segment.ids))
        if capacity is None:
            capacity, sequence = width, []
            sequences.append(sequence)
        else:
            sequence = by_capacity[capacity].pop()
            tree.mark(capacity, bool(by_capacity[capacity]))
        sequence.append(segment)
        by_capacity[capacity - len(segment.ids)].append(sequence)
        tree.mark(capacity - len(segment.ids), True)
    return sequences


def write_token_matrices(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    pad_id: int = 0,
    width: int = 4096,
    pool_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, pack them, write to the new directory ``path``, and return the result.

    Only documents longer than ``width`` are split, and no tokens are dropped. Each task packs its own partition in
    pools of about ``pool_tokens`` tokens, so there is no shuffle. Null or empty text yields just ``end_id``. Every row
    is written, including duplicates and rows with a null ID. Equal-length segments are ordered by document ID and text.
    """
    if not 0 < width <= 1 << 16 or min(end_id, pad_id) < 0:
        raise ValueError(
            "the width must be from 1 to 65,536, and ids cannot be negative"
        )
    tokenizer = WordTokenizer.from_file(tokenizer_file)
    id_dtype = "<u2" if max(tokenizer.n_ids - 1, end_id, pad_id) < 1 << 16 else "<u4"
    get_tokenizer = broadcast_value(docs.sparkSession, tokenizer)
    padding = np.full(width, pad_id, id_dtype)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCES_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = _iter_pools(
            split_documents(get_tokenizer().documents(batches, end_id), width),
            pool_tokens,
        )
        sequences = assign_sequence_ids(
            sequence for pool in pools for sequence in best_fit_decreasing(pool, width)
        )
        for sequence_batch in batched(sequences, _SEQUENCES_PER_BATCH):
            rows = [
                (sequence_id, *_serialize_sequence(sequence, padding))
                for sequence_id, sequence in sequence_batch
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    sort_partitions_by_content(docs).mapInArrow(
        pack_partition, _SEQUENCES_SCHEMA
    ).write.parquet(path)
    return docs.sparkSession.read.schema(_SEQUENCES_SCHEMA).parquet(path)


def decode_token_matrices(
    sequences: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more stored rows into token ID and position matrices for a training data loader."""
    ids, positions = (
        b"".join(sequences[name].to_pylist()) for name in ("input_ids", "position_ids")
    )
    id_dtype = "<u2" if len(ids) == len(positions) else "<u4"
    shape = (sequences.num_rows, -1)
    return np.frombuffer(ids, id_dtype).reshape(shape), np.frombuffer(
        positions, "<u2"
    ).reshape(shape)


def _iter_pools(segments: Iterable[Piece], pool_tokens: int) -> Iterator[list[Piece]]:
    """Group consecutive segments into pools. Each counts as at least 64 tokens, roughly its fixed memory overhead."""
    pool, n_tokens = [], 0
    for segment in segments:
        pool.append(segment)
        n_tokens += max(len(segment.ids), 64)
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    yield pool


def _serialize_sequence(sequence: Window, padding: np.ndarray) -> tuple:
    ids = padding.copy()
    positions = np.zeros(len(padding), "<u2")
    cu_seqlens = lengths_to_offsets([len(segment.ids) for segment in sequence]).tolist()
    for segment, start, stop in zip(sequence, cu_seqlens, cu_seqlens[1:]):
        ids[start:stop], positions[start:stop] = segment.ids, np.arange(stop - start)
    doc_ids = [segment.doc_id for segment in sequence]
    doc_starts = [segment.start for segment in sequence]
    return ids.tobytes(), positions.tobytes(), cu_seqlens, doc_ids, doc_starts
