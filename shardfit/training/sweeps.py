"""Sweeps: Spark jobs that apply a kernel to every cached block and sum the results.

A fit is a *procedure*: a generator that yields the sweeps it needs next and receives their sums. Procedures merged by
:func:`combine_procedures` share one job per round, so a parameter grid scans the data only as often as its longest fit.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, compress, islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from shardfit.limits import BURST_BYTES
from shardfit.storage import materialize_table
from shardfit.training.blocks import Block
from shardfit.training.layout import ALL_BLOCKS, TrainingSet
from shardfit.training.matrices import SparseMatrix
from shardfit.training.reduction import SLICE_SCHEMA, sum_slices, to_slices
from shardfit.training.transport import (
    BLOCK_BATCH_BYTES,
    PrepickledFunction,
    arrow_batch_limit,
    buffer_results,
    job_arguments,
    task_arguments,
)
from shardfit.training.weights import ArrayWeights, LocalArrays, TableWeights, Weights

# Number of scalar statistics that a kernel returns alongside its vector.
NUM_SWEEP_STATS = 4

# Up to this many weights and tasks, planning and broadcast overhead exceeds the computation. The weights are then
# sent inline with each task instead, so that the next sweep can reuse the query plan.
_MAX_INLINE_WEIGHTS = 1 << 14
_MAX_INLINE_TASKS = 128
_MAX_CACHED_PLANS = 4

Kernel = Callable[[Block, np.ndarray], tuple[np.ndarray, Sequence[float]]]
Sums = tuple[Weights, list[float]]
T = TypeVar("T")

# A DataFrame of blocks and the filter conditions that the sweeps of one job apply to it.
_Scan = tuple[DataFrame, tuple[str, ...]]

_unpack = PrepickledFunction(Block.unpack)
_to_slices = PrepickledFunction(to_slices)


@dataclass(frozen=True, eq=False)
class Sweep:
    """A request to sum a kernel over the blocks of ``sources`` that match a SQL ``condition``.

    The kernel takes a block and the weights of the block's columns. It returns a vector over the same columns, summed
    by feature (and by shard, if the weights are per shard), and ``NUM_SWEEP_STATS`` scalars, summed over all blocks.
    With ``whole_model`` it takes the full weight vector instead, and sparse blocks are widened to match.
    """

    kernel: Kernel
    weights: Weights
    sources: tuple[DataFrame, ...]
    condition: str = ALL_BLOCKS
    whole_model: bool = False


Procedure = Generator[list[Sweep], list[Sums], T]


def combine_procedures(procedures: Sequence[Procedure[T]]) -> Procedure[list[T]]:
    """Combine procedures into one that advances them in lockstep until all have returned."""
    results: dict[int, T] = {}
    responses: dict[int, list[Sums] | None] = dict.fromkeys(range(len(procedures)))
    while True:
        requests: dict[int, list[Sweep]] = {}
        for index, response in responses.items():
            try:
                requests[index] = procedures[index].send(response)
            except StopIteration as stop:
                results[index] = stop.value
        if not requests:
            return [results[index] for index in range(len(procedures))]
        sums = iter((yield [sweep for sweeps in requests.values() for sweep in sweeps]))
        responses = {
            index: list(islice(sums, len(sweeps))) for index, sweeps in requests.items()
        }


def run(data: TrainingSet, procedure: Procedure[T]) -> T:
    """Run a procedure to completion. Its weights must be either all arrays or all tables."""
    responses = None
    with np.errstate(all="ignore"):
        while True:
            try:
                sweeps = procedure.send(responses)
            except StopIteration as stop:
                return stop.value
            has_table_weights = isinstance(sweeps[0].weights, TableWeights)
            responses = (
                _run_joined(sweeps)
                if has_table_weights
                else _run_broadcast(data, sweeps)
            )
            data.work["sweeps"] += 1


def _run_broadcast(data: TrainingSet, sweeps: Sequence[Sweep]) -> list[Sums]:
    """Run sweeps with array weights in a single job that scans each required block once."""
    spark = data.spark
    offsets = np.cumsum(
        [0, *(NUM_SWEEP_STATS + sweep.weights.values.size for sweep in sweeps)]
    )
    sweeps_by_source: dict[DataFrame, dict[str, list[int]]] = {}
    for sweep_index, sweep in enumerate(sweeps):
        for source_df in sweep.sources:
            sweeps_by_source.setdefault(source_df, {}).setdefault(
                sweep.condition, []
            ).append(sweep_index)
    accumulate_fns = [
        partial(_accumulate_kernel, sweep.kernel, sweep.whole_model) for sweep in sweeps
    ]
    states = [_state(sweep.weights) for sweep in sweeps]
    task_args = (
        offsets,
        [list(by_condition.values()) for by_condition in sweeps_by_source.values()],
        accumulate_fns,
    )
    scans = tuple(
        (source_df, tuple(by_condition))
        for source_df, by_condition in sweeps_by_source.items()
    )
    num_tasks = data.partitions * len(sweeps_by_source)
    with ExitStack() as stack:
        stack.enter_context(arrow_batch_limit(spark, BLOCK_BATCH_BYTES))
        if offsets[-1] <= _MAX_INLINE_WEIGHTS and num_tasks <= _MAX_INLINE_TASKS:
            stack.enter_context(job_arguments(spark, (*task_args, states)))
            partial_sums_df = _get_cached_plan(data, scans)
        else:
            broadcast_states = spark.sparkContext.broadcast(states)
            stack.callback(broadcast_states.destroy)
            partial_sums_df = _build_plan(
                scans, lambda: (*task_args, broadcast_states.value)
            )
        sums = sum_slices(partial_sums_df, offsets[-1], num_tasks)
    return [
        (
            replace(
                sweep.weights,
                values=sweep_sums[NUM_SWEEP_STATS:].reshape(sweep.weights.values.shape),
            ),
            sweep_sums[:NUM_SWEEP_STATS].tolist(),
        )
        for sweep, sweep_sums in zip(sweeps, np.split(sums, offsets[1:-1]), strict=True)
    ]


def _state(weights: ArrayWeights) -> tuple:
    shard_layout = (
        (weights.shards, weights.bounds)
        if isinstance(weights, LocalArrays)
        else (None, None)
    )
    return weights.features.ravel(), weights.values.ravel(), *shard_layout


def _build_plan(
    scans: tuple[_Scan, ...], get_arguments: Callable[[], tuple]
) -> DataFrame:
    """Build a DataFrame of per-task partial sums over the given sources and conditions."""
    return reduce(
        DataFrame.union,
        (
            _task_sums(*scan, source_index, get_arguments)
            for source_index, scan in enumerate(scans)
        ),
    )


def _get_cached_plan(data: TrainingSet, scans: tuple[_Scan, ...]) -> DataFrame:
    if scans not in data.plans:
        if len(data.plans) == _MAX_CACHED_PLANS:
            del data.plans[next(iter(data.plans))]
        data.plans[scans] = _build_plan(scans, task_arguments)
    return data.plans[scans]


@PrepickledFunction
def _accumulate_kernel(
    kernel: Kernel, whole_model: bool, block: Block, state: tuple, sums: np.ndarray
) -> None:
    features, values, shards, bounds = state
    start, stop = (
        (0, len(features))
        if shards is None
        else bounds[np.searchsorted(shards, block.shard_id) :][:2]
    )
    if not whole_model:
        indices = start + np.searchsorted(features[start:stop], block.matrix.columns)
    else:
        indices = slice(start, stop)
        if isinstance(block.matrix, SparseMatrix):
            block = replace(block, matrix=block.matrix.widened(features[indices]))
    vector, stats = kernel(block, values[indices])
    sums[:NUM_SWEEP_STATS] += stats
    sums[NUM_SWEEP_STATS:][indices] += vector


def _task_sums(
    source_df: DataFrame,
    conditions: tuple[str, ...],
    source_index: int,
    get_arguments: Callable,
) -> DataFrame:
    """Compute per-partition sums over the source at ``source_index`` for the sweeps listed in the job arguments."""
    if ALL_BLOCKS not in conditions:
        source_df = source_df.where(
            " OR ".join(f"({condition})" for condition in conditions)
        )
    if len(conditions) > 1:
        source_df = source_df.withColumn(
            "meets", expr(f"array({', '.join(conditions)})")
        )

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets, sweeps_by_source, accumulate_fns, states = get_arguments()
        sums = np.zeros(offsets[-1])
        with np.errstate(all="ignore"):
            for batch in batches:
                for row_index in range(len(batch)):
                    block = _unpack(batch, row_index)
                    condition_mask = (
                        batch["meets"][row_index].as_py()
                        if len(conditions) > 1
                        else [True]
                    )
                    for k in chain.from_iterable(
                        compress(sweeps_by_source[source_index], condition_mask)
                    ):
                        accumulate_fns[k](
                            block, states[k], sums[offsets[k] : offsets[k + 1]]
                        )
        yield _to_slices(sums)

    return source_df.mapInArrow(sum_partition, SLICE_SCHEMA)


def _run_joined(sweeps: Sequence[Sweep]) -> list[Sums]:
    """Run sweeps with table weights, materializing each weight alongside its sum in a single write.

    Scalar statistics are stored in the same table under negative feature indices.
    """
    partial_dfs = []
    for sweep_index, sweep in enumerate(sweeps):
        sweep_dfs = [_block_sums(source_df, sweep) for source_df in sweep.sources]
        if not sweep.weights.by_shard:
            sweep_dfs.append(
                sweep.weights.rows.selectExpr(
                    "0L AS shard_id", "feature_index", "weight", "0D AS total"
                )
            )
        partial_dfs += [df.withColumn("sweep", lit(sweep_index)) for df in sweep_dfs]
    grouped = reduce(DataFrame.union, partial_dfs).groupBy(
        "sweep", "shard_id", "feature_index"
    )
    with arrow_batch_limit(partial_dfs[0].sparkSession, BLOCK_BATCH_BYTES):
        totals_df = materialize_table(
            grouped.agg(F.max("weight").alias("weight"), F.sum("total").alias("total"))
        )
    stats = {
        (row.sweep, row.feature_index): row.total
        for row in totals_df.where("feature_index < 0").collect()
    }
    results = []
    for sweep_index, sweep in enumerate(sweeps):
        sweep_totals_df = totals_df.where(
            f"sweep = {sweep_index} AND feature_index >= 0"
        )
        sweep.weights.rest_on(sweep_totals_df)
        vector = TableWeights(sweep_totals_df, col("total"), sweep.weights.by_shard)
        results.append(
            (
                vector,
                [
                    stats.get((sweep_index, stat_index), 0.0)
                    for stat_index in range(-NUM_SWEEP_STATS, 0)
                ],
            )
        )
    return results


def _block_sums(source_df: DataFrame, sweep: Sweep) -> DataFrame:
    """Join each block with only the weights of its columns and apply the kernel.

    Only weights are shuffled; blocks stay in their partitions. A feature is joined once per block that uses it, rather
    than once per row, so frequent features do not create hot keys.
    """
    kernel = sweep.kernel
    by_shard = sweep.weights.by_shard
    blocks_df = source_df.where(sweep.condition)
    block_weights_df = (
        blocks_df.select(
            "block_id", "shard_id", explode("columns").alias("feature_index")
        )
        .join(sweep.weights.rows.hint("merge"), sweep.weights.keys)
        .groupBy("block_id")
        .agg(
            sort_array(collect_list(struct("feature_index", "weight")))["weight"].alias(
                "weights"
            )
        )
    )

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, arrow_weights in enumerate(batch["weights"]):
                block = _unpack(batch, row_index)
                weights = (
                    arrow_weights.values.to_numpy()
                    if arrow_weights.is_valid
                    else np.empty(0)
                )
                with np.errstate(all="ignore"):
                    vector, stats = kernel(block, weights)
                features = np.append(
                    np.arange(-NUM_SWEEP_STATS, 0, dtype=np.int32), block.matrix.columns
                )
                yield pa.record_batch(
                    {
                        "shard_id": np.where(
                            by_shard & (features >= 0), block.shard_id, 0
                        ),
                        "feature_index": features,
                        "weight": np.append(np.zeros(NUM_SWEEP_STATS), weights),
                        "total": np.append(stats, vector),
                    }
                )

    burst_bytes = BURST_BYTES.of(source_df.sparkSession)
    return blocks_df.join(
        block_weights_df.hint("shuffle_hash"), "block_id", "left"
    ).mapInArrow(
        lambda batches: buffer_results(apply_kernel(batches), burst_bytes),
        "shard_id long, feature_index int, weight double, total double",
    )
