"""Tree aggregation with numpy: each task computes partial aggregates (summaries), which are merged by tree reduction.

A summary is a tuple of numbers and arrays whose size is independent of the row count. Summaries are merged in
partition order, so the same partitions give bitwise-identical results.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructType

from cardsieve.functions.vectors import configure_malloc, to_matrix
from cardsieve.operators.joins import ID_HASH
from cardsieve.session import with_scan_parallelism, with_settings
from cardsieve.sources.schemas import ID
from cardsieve.sources.workspace import materialize

SummariseFn = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]]
MergeFn = Callable[[tuple, tuple], tuple]

# Number of summaries merged per task, and the maximum number collected to the driver.
_FAN_IN = 32
_SUMMARY_SCHEMA = StructType().add("part_no", LongType()).add("summary", BinaryType())

# Limiting the waves chained per job bounds the plan size and the recomputation after an executor loss. Each task also
# reports metrics for its entire lineage, so a long chain would send the driver more bytes than the states themselves.
_WAVES_PER_JOB = 4

# Shard jobs set their own partitioning, so adaptive replanning after each stage would only add overhead.
# Each row holds a whole shard, so send workers one row per batch, however many rows the task reads.
_SHARD_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


def add(left: tuple, right: tuple) -> tuple:
    return tuple(x + y for x, y in zip(left, right))


def fold(
    df: DataFrame,
    summarise_fn: SummariseFn,
    merge_fn: MergeFn = add,
    n_partitions: int | None = None,
) -> tuple:
    """Apply ``summarise_fn`` to each partition's batches and merge the summaries. Pass ``n_partitions`` if known."""
    summaries_df = _fold_partitions(df, summarise_fn, merge_fn)
    while n_partitions is None or n_partitions > _FAN_IN:
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = (
            math.ceil(n_partitions / _FAN_IN) if n_partitions else math.isqrt(n_cores)
        )
        repartitioned_df = summaries_df.repartition(
            n_partitions, "part_no"
        ).sortWithinPartitions("part_no")
        summaries_df = _fold_partitions(
            repartitioned_df, _deserialize_summaries, merge_fn
        )
    return _collect_and_merge(summaries_df, merge_fn)


def _fold_partitions(
    df: DataFrame, summarise_fn: SummariseFn, merge_fn: MergeFn
) -> DataFrame:
    def fold_partition(batches):
        configure_malloc()
        summaries = iter(summarise_fn(batches))
        if (first := next(summaries, None)) is not None:
            yield _serialize_summary(
                TaskContext.get().partitionId(), reduce(merge_fn, summaries, first)
            )

    return df.mapInArrow(fold_partition, _SUMMARY_SCHEMA)


def _collect_and_merge(summaries_df: DataFrame, merge_fn: MergeFn) -> tuple:
    if not len(collected := summaries_df.toArrow()):
        raise ValueError("there are no rows to fit on")
    return _merge_in_order(collected, merge_fn)


def _merge_in_order(summaries: pa.Table, merge_fn: MergeFn) -> tuple:
    return reduce(
        merge_fn, _deserialize_summaries(summaries.sort_by("part_no").to_batches())
    )


def _serialize_summary(partition_id: int, summary: tuple) -> pa.RecordBatch:
    return pa.record_batch(
        {"part_no": [partition_id], "summary": [pickle.dumps(tuple(summary))]}
    )


def _deserialize_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        pickle.loads(summary.as_buffer())
        for batch in batches
        for summary in batch["summary"]
    )


@dataclass(frozen=True)
class ShardedMatrices:
    """Vectors stored as two matrices per shard, ``fit`` and ``held_out``, for repeated reads during iterative training.

    The matrices are kept in shared storage, partitioned by *wave*: a group of ``wave_size`` consecutive shards.
    """

    blocks: DataFrame
    n_shards: int
    wave_size: int

    @property
    def n_waves(self) -> int:
        return self.n_shards // self.wave_size

    def total(
        self,
        summarise_fn: Callable[[int, np.ndarray], tuple],
        merge_fn: MergeFn = add,
        matrix_col: str = "fit",
        wave_no: int | None = None,
    ) -> tuple:
        """Apply ``summarise_fn`` to each shard's id and matrix and merge the results, over all shards or a single wave.

        Only the selected matrices are read, and only their tasks are launched. The merge order is deterministic.
        """
        summaries_df = _summarise_shards(
            self._matrices(matrix_col, wave_no), summarise_fn
        )
        return _collect_and_merge(
            _tree_reduce(
                summaries_df,
                self.n_shards if wave_no is None else self.wave_size,
                merge_fn,
            ),
            merge_fn,
        )

    def relay(
        self,
        initial_state: tuple,
        summarise_fn: Callable[[tuple, int, np.ndarray], tuple],
        finalise_fn: Callable[[tuple], tuple],
        merge_fn: MergeFn = add,
    ) -> tuple:
        """Process the waves sequentially, updating the state after each one, and return the final state.

        ``summarise_fn`` receives the current state, a shard id and its matrix. ``finalise_fn`` converts a wave's merged
        summaries into the next state. State is passed between tasks by shuffle and between jobs through shared storage,
        so only the final state is collected to the driver, regardless of the number of waves.
        """

        def finalise_wave(batches):
            if batches := list(batches):
                yield _serialize_summary(
                    0,
                    finalise_fn(
                        _merge_in_order(pa.Table.from_batches(batches), merge_fn)
                    ),
                )

        def summarise_with_state(
            shard_id: int, matrix: np.ndarray, previous_state: tuple
        ) -> tuple:
            return summarise_fn(previous_state, shard_id, matrix)

        def process_wave(matrices_df: DataFrame, shard_fn: Callable) -> DataFrame:
            summaries_df = _tree_reduce(
                _summarise_shards(matrices_df, shard_fn), self.wave_size, merge_fn
            )
            return summaries_df.repartition(1).mapInArrow(
                finalise_wave, _SUMMARY_SCHEMA
            )

        state_df = process_wave(
            self._matrices("fit", 0), partial(summarise_fn, initial_state)
        )
        for wave_no in range(1, self.n_waves):
            if wave_no % _WAVES_PER_JOB == 0:
                state_df = materialize(state_df, compression="none")
            # The state row is computed once and fetched by each task. A broadcast would collect it to the driver first.
            replicated_state_df = (
                state_df.select("summary").repartition(1).hint("shuffle_replicate_nl")
            )
            state_df = process_wave(
                self._matrices("fit", wave_no).crossJoin(replicated_state_df),
                summarise_with_state,
            )
        return _collect_and_merge(state_df, add)

    def per_row(
        self,
        matrix_fn: Callable[[np.ndarray], np.ndarray],
        output_col: str,
        reader: SparkSession,
    ) -> DataFrame:
        """Return each ``fit`` row's id and its value in ``matrix_fn(matrix)`` as a scratch table in session ``reader``."""

        def map_shards(batches):
            configure_malloc()
            for batch in batches:
                for ids, block in zip(*batch.columns):
                    yield pa.record_batch(
                        [ids.values, matrix_fn(pickle.loads(block.as_buffer()))],
                        [ID, output_col],
                    )

        schema = (
            StructType()
            .add(ID, self.blocks.schema["fit_ids"].dataType.elementType)
            .add(output_col, DoubleType())
        )
        return materialize(
            self.blocks.select("fit_ids", "fit").mapInArrow(map_shards, schema),
            reader=reader,
        )

    def _matrices(self, matrix_col: str, wave_no: int | None) -> DataFrame:
        blocks_df = (
            self.blocks
            if wave_no is None
            else self.blocks.filter(f"wave_no = {wave_no}")
        )
        return blocks_df.selectExpr("shard_no", matrix_col)


def _summarise_shards(
    matrices_df: DataFrame, summarise_fn: Callable[..., tuple]
) -> DataFrame:
    """Summarise each non-empty shard from its id, its matrix and any additional pickled columns."""

    def map_shards(batches):
        configure_malloc()
        for batch in batches:
            for shard_id, *blocks in zip(batch[0].to_pylist(), *batch.columns[1:]):
                matrix, *extra_args = (
                    pickle.loads(block.as_buffer()) for block in blocks
                )
                if len(matrix):
                    yield _serialize_summary(
                        shard_id, summarise_fn(shard_id, matrix, *extra_args)
                    )

    return matrices_df.mapInArrow(map_shards, _SUMMARY_SCHEMA)


def _tree_reduce(
    summaries_df: DataFrame, n_summaries: int, merge_fn: MergeFn
) -> DataFrame:
    """Merge groups of consecutive summaries until at most ``_FAN_IN`` remain, few enough for a single task."""

    def merge_group(key, group):
        return pa.table(
            _serialize_summary(key[0].as_py(), _merge_in_order(group, merge_fn))
        )

    while n_summaries > _FAN_IN:
        n_summaries = math.ceil(n_summaries / _FAN_IN)
        keyed_df = summaries_df.withColumn(
            "run_no", F.expr(f"part_no DIV {_FAN_IN}")
        ).repartition(n_summaries, "run_no")
        summaries_df = keyed_df.groupBy("run_no").applyInArrow(
            merge_group, _SUMMARY_SCHEMA
        )
    return summaries_df


@dataclass(frozen=True)
class DeterministicSharding:
    """Rows with unique ids, split into partitions (shards) whose contents and order depend only on the ids.

    Models fitted on the shards are independent of the input partitioning, and a lost partition is recomputed exactly.
    """

    rows: DataFrame
    n_rows: int
    n_shards: int
    wave_size: int

    @classmethod
    def of(
        cls, df: DataFrame, wave_size: int = 8, shard_rows: int = 32_768
    ) -> DeterministicSharding:
        """Repartition ``df`` into enough waves of ``wave_size`` shards to limit each shard to about ``shard_rows`` rows."""
        n_rows = df.count()
        n_shards = wave_size * max(1, math.ceil(n_rows / (wave_size * shard_rows)))
        return cls(
            df.repartition(n_shards, F.expr(ID_HASH)).sortWithinPartitions(ID),
            n_rows,
            n_shards,
            wave_size,
        )

    def packed(
        self,
        vector_col: Column | str,
        dtype: type = np.float64,
        held_out_expr: str = "false",
    ) -> ShardedMatrices:
        """Materialize each shard's vectors as matrices without another shuffle."""

        def pack_shard(batches):
            if batches := list(batches):
                table = pa.Table.from_batches(batches)
                shard_id = TaskContext.get().partitionId()
                matrix = to_matrix(table["vector"]).astype(dtype, copy=False)
                is_held_out = table["held_out"].to_numpy()
                blocks = (
                    [pickle.dumps(split, protocol=5)]
                    for split in (matrix[~is_held_out], matrix[is_held_out])
                )
                ids = table[ID].filter(~is_held_out).combine_chunks()
                id_list = pa.ListArray.from_arrays([0, len(ids)], ids)
                yield pa.record_batch(
                    [[shard_id], *blocks, id_list],
                    ["shard_no", "fit", "held_out", "fit_ids"],
                )

        vectors_df = self.rows.select(ID, vector_col, F.expr(held_out_expr)).toDF(
            ID, "vector", "held_out"
        )
        id_type = dict(vectors_df.dtypes)[ID]
        blocks_df = vectors_df.mapInArrow(
            pack_shard,
            f"shard_no bigint, fit binary, held_out binary, fit_ids array<{id_type}>",
        )
        waves_df = blocks_df.withColumn(
            "wave_no", F.expr(f"shard_no DIV {self.wave_size}")
        )
        # Shards are not splittable, so higher scan parallelism would only add empty tasks.
        reader = with_settings(
            with_scan_parallelism(waves_df.sparkSession, per_core=1), _SHARD_SPARK_CONF
        )
        materialized_df = materialize(
            waves_df, partition_by="wave_no", compression="none", reader=reader
        )
        return ShardedMatrices(materialized_df, self.n_shards, self.wave_size)
