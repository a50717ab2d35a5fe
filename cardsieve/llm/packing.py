"""Online bin packing of documents into training windows using the sum-of-squares algorithm (Csirik et al., 2006).

Each task streams through its partition, tokenizing, packing and emitting full windows, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.llm.tasks import select_id_and_text, broadcast_value
from cardsieve.llm.tokenizer import WordTokenizer

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_WINDOWS_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def split_documents(
    documents: Iterable[tuple[int | None, np.ndarray]], capacity: int
) -> Iterator[Piece]:
    """Yield each document as one piece or, if it exceeds ``capacity``, as full-size pieces plus any remainder."""
    for doc_id, token_ids in documents:
        for start in range(0, len(token_ids), capacity):
            yield Piece(
                doc_id,
                len(token_ids),
                start,
                token_ids[start : start + capacity].copy(),
            )


def sort_partitions_by_content(docs: DataFrame) -> DataFrame:
    """Sort each partition by id and text so that packing is deterministic across task retries."""
    return select_id_and_text(docs).sortWithinPartitions("doc_id", "text")


def assign_sequence_ids(windows: Iterable[Window]) -> Iterator[tuple[int, Window]]:
    """Assign each window an id. Ids are unique across partitions but not consecutive."""
    return enumerate(windows, TaskContext.get().partitionId() << 32)


class SumOfSquaresPacker:
    """Greedily minimises the sum of squares of ``counts[level]``, the number of open windows at each fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level (0 for a new window) that minimises the sum of squares; ties go to the fullest."""
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - length + 1] > 0)[::-1], 0
        )
        source_delta = np.where(levels > 0, 1 - 2 * self.counts[levels], 0)
        target_delta = np.where(
            levels + length < self.capacity, 1 + 2 * self.counts[levels + length], 0
        )
        return int(levels[np.argmin(source_delta + target_delta)])

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            self.counts[level] -= 1
            window = self._windows[level].pop()
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self.counts[level] += 1
        self._windows[level].append(window)
        return None

    def open_windows(self) -> list[Window]:
        """Return the partially filled windows, fullest first."""
        return [
            window
            for level in sorted(self._windows, reverse=True)
            for window in self._windows[level]
        ]


def pack_stream(
    pieces: Iterable[Piece], capacity: int, top_up: bool
) -> Iterator[Window]:
    """Yield each window as soon as it is full, then flush the open windows at the end of the stream."""
    packer = SumOfSquaresPacker(capacity)
    yield from filter(None, map(packer.place, pieces))
    yield from (
        _top_up_windows(packer.open_windows(), capacity)
        if top_up
        else packer.open_windows()
    )


def _top_up_windows(sorted_windows: list[Window], capacity: int) -> Iterator[Window]:
    """Fill windows, sorted fullest first, with tokens from the emptiest, leaving at most one partially filled."""
    windows = deque(sorted_windows)
    while windows:
        window = windows.popleft()
        free_space = capacity - sum(len(piece.ids) for piece in window)
        while free_space and windows:
            moved, remainder = windows[-1].pop().cut(free_space)
            window.append(moved)
            free_space -= len(moved.ids)
            if len(remainder.ids):
                windows[-1].append(remainder)
            elif not windows[-1]:
                windows.pop()
        yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    top_up: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the results into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence, without gaps) and ``ids`` (little-endian 32-bit integers).

    Documents longer than ``capacity`` are split. With ``top_up``, the few windows still open at the end of a partition
    are also split to fill each other. A null or empty text yields only ``end_id``. Every row is packed, including
    duplicates and rows with a null id; rows with the same id are processed in text order.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    get_tokenizer = broadcast_value(
        docs.sparkSession, WordTokenizer.from_file(tokenizer_file)
    )
    schema = to_arrow_schema(StructType.fromDDL(_PIECES_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = split_documents(get_tokenizer().documents(batches, end_id), capacity)
        for windows in batched(
            assign_sequence_ids(pack_stream(pieces, capacity, top_up)),
            _WINDOWS_PER_BATCH,
        ):
            rows = [
                row
                for sequence_id, window in windows
                for row in _window_to_rows(sequence_id, window)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    return sort_partitions_by_content(docs).mapInArrow(pack_partition, _PIECES_SCHEMA)


def _window_to_rows(sequence_id: int, window: Window) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, token_ids in window:
        yield doc_id, start, len(
            token_ids
        ), doc_tokens, sequence_id, offset, token_ids.astype("<u4").tobytes()
        offset += len(token_ids)
