"""Training sets: examples are packed into cached blocks once, so every iteration can read them without a shuffle."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    collect_list,
    explode,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shardfit.functions.draws import sampling_key
from shardfit.functions.vectors import FeatureSpace
from shardfit.limits import BLOCK_VALUES, BROADCAST_VALUES, BURST_BYTES, SHARD_VALUES
from shardfit.sources.examples import Examples, NoExamplesError
from shardfit.training.blocks import (
    BLOCK_SCHEMA,
    PARTITION_SHIFT,
    pack_as_shard,
    pack_partition,
    pack_unsorted,
)
from shardfit.training.placement import partition_shards, estimate_num_partitions
from shardfit.training.settings import (
    MINIBATCH,
    OPTIMIZERS,
    SINGLE_LOCAL_STEP,
    TINY_BATCH,
)
from shardfit.training.transport import (
    UNMEASURED_BATCH_BYTES,
    arrow_batch_limit,
    buffer_results,
)

log = logging.getLogger(__name__)

BLOCK_COLUMNS = from_arrow_schema(BLOCK_SCHEMA)
ALL_BLOCKS = "true"

# Up to this many dense features, the Arrow batch row limit is enough to bound the batch size in bytes.
_MAX_UNMEASURED_DIMENSION = 1000

_CONTENT_COLUMNS = ("key", "labels", "features")
_BLOCK_TOTALS = (
    "sum(rows) AS examples",
    "count(*) AS blocks",
    "sum(numbers) AS numbers",
    f"count_if(block_id % {1 << PARTITION_SHIFT} = 0) AS partitions",
    "min(shard_id) AS first_shard",
    "sum(if(is_split, 0, size(shard_ids))) AS whole_shards",
    "count_if(is_split) AS split_blocks",
)


@dataclass(frozen=True)
class Scope:
    """The subset of a training set used by a fit: its size and the SQL predicate that selects its blocks."""

    examples: int
    shards: int
    first_shard: int
    condition: str = ALL_BLOCKS

    @classmethod
    def of(cls, part_sizes: Mapping[int, int]) -> Scope:
        """Create a scope over the given parts of a training set built by :func:`build_training_set_by_part`."""
        if not part_sizes:
            raise NoExamplesError
        condition = (
            f"shard_id IN ({', '.join(f'{part}L' for part in sorted(part_sizes))})"
        )
        return cls(
            sum(part_sizes.values()), len(part_sizes), min(part_sizes), condition
        )


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Cached blocks of usable examples. Use it as a context manager to unpersist the blocks on exit.

    :param optimizers: the optimizers that this layout supports.
    :param left_out: the number of rows dropped as unusable.
    :param partitions: an upper bound on the number of non-empty partitions.
    :param split_shards: the number of shards split across blocks.
    :param split_blocks: the number of blocks that belong to split shards.
    :param keyed: whether the blocks are partitioned by ``block_id``, so joins on that key do not shuffle them.
    :param moments: second moments from :mod:`shardfit.training.moments`, cached for later fits.
    :param batchings: batch-aligned blocks from :mod:`shardfit.training.seams`, cached for later iterations.
    :param plans: query plans of the most recent sweeps (passes over the data), cached for reuse.
    :param work: counts the ``sweeps`` run over this training set and its keyed copies.
    """

    blocks: DataFrame
    space: FeatureSpace
    labels: tuple[str, ...]
    optimizers: frozenset[str]
    scope: Scope
    left_out: int
    partitions: int
    split_shards: int = 0
    split_blocks: int = 0
    keyed: bool = False
    work: Counter = field(default_factory=Counter, repr=False)
    moments: dict = field(default_factory=dict, init=False, repr=False)
    batchings: dict = field(default_factory=dict, init=False, repr=False)
    plans: dict = field(default_factory=dict, init=False, repr=False)

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.unpersist()

    @property
    def spark(self) -> SparkSession:
        return self.blocks.sparkSession

    def feature_table(self) -> DataFrame:
        """Return the distinct ``feature_index`` values present in the examples."""
        return self.blocks.select(explode("columns").alias("feature_index")).distinct()

    @cached_property
    def features(self) -> np.ndarray | None:
        """The sorted feature indices present in the examples, or None if there are too many to broadcast."""
        return self.features_up_to(BROADCAST_VALUES.of(self.spark))

    def features_up_to(self, limit: int) -> np.ndarray | None:
        if self.space.sparse:
            features = np.sort(
                self.feature_table()
                .limit(limit + 1)
                .toArrow()["feature_index"]
                .to_numpy()
            )
        else:
            features = np.arange(min(self.space.dimension, limit + 1), dtype=np.int32)
        return features if len(features) <= limit else None

    def dimension(self) -> int:
        """Return the largest feature index present, plus one."""
        if self.features is None:
            return self.blocks.agg(F.max(array_max("columns"))).first()[0] + 1
        return int(self.features.max(initial=-1)) + 1

    @cached_property
    def split_shard_ids(self) -> np.ndarray:
        """The sorted ids of the split shards. Collects to the driver, so check ``split_shards`` first."""
        return np.sort(
            self.blocks.where("is_split")
            .select("shard_id")
            .distinct()
            .toArrow()["shard_id"]
            .to_numpy()
        )

    @cached_property
    def split_cells(self) -> int:
        """The total number of local model weights across split shards, counting only the features each shard uses."""
        return self._used_by_split_shards().count()

    @cached_property
    def split_features(self) -> list[np.ndarray]:
        """The sorted features of each split shard, ordered by shard id. Check ``split_cells`` before collecting."""
        features_df = (
            self._used_by_split_shards()
            .groupBy("shard_id")
            .agg(collect_list("feature_index").alias("features"))
        )
        table = features_df.toArrow()
        by_shard = dict(
            zip(
                table["shard_id"].to_pylist(),
                (row.values for row in table["features"]),
                strict=True,
            )
        )
        return [
            np.sort(np.asarray(by_shard.get(shard_id, []), np.int32))
            for shard_id in self.split_shard_ids.tolist()
        ]

    def _used_by_split_shards(self) -> DataFrame:
        return (
            self.blocks.where("is_split")
            .select("shard_id", explode("columns").alias("feature_index"))
            .distinct()
        )

    def keyed_copy(self, partitions: int | None = None) -> TrainingSet:
        """Return a cached copy with the blocks repartitioned by ``block_id``."""
        partitions = partitions or self.partitions
        blocks = self.blocks.repartition(partitions, "block_id").persist()
        blocks.count()
        return replace(self, blocks=blocks, partitions=partitions, keyed=True)


def training_set(
    examples: Examples, optimizers: Collection[str] = OPTIMIZERS
) -> TrainingSet:
    """Cache the usable examples in the cheapest layout that supports the given optimizers.

    For ``minibatch`` and a single linear local step (see ``Settings.layout``), rows are packed without a shuffle.
    Examples without a ``shard_id`` column also skip the shuffle: each input partition becomes one shard, regardless
    of size, and keeps its row order.

    :raises NoExamplesError: if no example is usable.
    """
    optimizers = frozenset(optimizers) | {MINIBATCH}
    if optimizers == {MINIBATCH}:
        return _build_without_shuffle(examples, optimizers)
    if "shard_id" not in examples.rows.columns:
        return _build_by_partition(examples, optimizers)
    if optimizers == {MINIBATCH, SINGLE_LOCAL_STEP}:
        return _build_without_shuffle(examples, optimizers)
    return _build_by_shard(examples, optimizers)


def build_training_set_by_part(
    examples: Examples, part_col: Column
) -> tuple[TrainingSet, dict[int, int]]:
    """Cache the examples without a shuffle, so that ``minibatch`` fits can filter by part, such as a fold or a day.

    Returns the training set and the example count per part, sorted by part; see :meth:`Scope.of`.
    """
    rows, observation = _usable_rows(examples.sharded_by(part_col))
    blocks = _packed(
        rows.withColumn("is_split", lit(True)).sortWithinPartitions("shard_id")
    )
    part_stats = _cache_blocks(blocks, examples.space, by=["shard_id"])
    part_sizes = {row.shard_id: row.examples for row in sorted(part_stats)}
    totals = {
        name: sum(row[name] for row in part_stats)
        for name in ("examples", "blocks", "numbers", "partitions")
    }
    summary = Row(
        **totals,
        first_shard=min(part_sizes),
        whole_shards=len(part_sizes),
        split_blocks=0,
    )
    return (
        _finish(
            examples,
            frozenset({MINIBATCH}),
            blocks,
            summary,
            observation.get["left_out"],
        ),
        part_sizes,
    )


def _build_without_shuffle(
    examples: Examples, optimizers: frozenset[str]
) -> TrainingSet:
    rows, observation = _usable_rows(examples)
    has_shards = SINGLE_LOCAL_STEP in optimizers
    shard_expr = "shard_id" if has_shards else "0L AS shard_id"
    blocks = _packed(
        rows.selectExpr(shard_expr, "false AS is_split", *_CONTENT_COLUMNS),
        pack_unsorted,
    )
    (summary,) = _cache_blocks(blocks, examples.space)
    num_shards = (
        blocks.select(explode("shard_ids")).distinct().count() if has_shards else 1
    )
    summary = Row(**summary.asDict() | {"whole_shards": num_shards})
    return _finish(examples, optimizers, blocks, summary, observation.get["left_out"])


def _build_by_partition(examples: Examples, optimizers: frozenset[str]) -> TrainingSet:
    rows, observation = _usable_rows(examples)
    pack = partial(pack_as_shard, shard_values=SHARD_VALUES.of(rows.sparkSession))
    blocks = _packed(
        rows.selectExpr(
            "bigint(spark_partition_id()) AS shard_id",
            "false AS is_split",
            *_CONTENT_COLUMNS,
        ),
        pack,
    )
    (summary,) = _cache_blocks(blocks, examples.space)
    return _finish(examples, optimizers, blocks, summary, observation.get["left_out"])


def _build_by_shard(examples: Examples, optimizers: frozenset[str]) -> TrainingSet:
    flagged_df = _flag_usable_rows(examples)
    if examples.costly:
        flagged_df.persist()
    try:
        rows, total_rows = partition_shards(
            flagged_df, examples.space, ordered=TINY_BATCH in optimizers
        )
        blocks = _packed(rows)
        (summary,) = _cache_blocks(blocks, examples.space)
    finally:
        if examples.costly:
            flagged_df.unpersist()
    return _finish(examples, optimizers, blocks, summary, total_rows - summary.examples)


def _flag_usable_rows(examples: Examples) -> DataFrame:
    """Select the columns needed to build blocks, and flag rows with a null ``shard_id`` or ``row_id`` as unusable."""
    rows = examples.rows.withColumn("row_id", examples.row_id())
    id_cols = [name for name in ("shard_id", "row_id") if name in rows.columns]
    return rows.select(
        *id_cols,
        sampling_key(id_cols).alias("key"),
        array(*examples.labels).cast("array<double>").alias("labels"),
        "features",
        expr(
            " AND ".join(["usable", *(f"{name} IS NOT NULL" for name in id_cols)])
        ).alias("usable"),
    )


def _usable_rows(examples: Examples) -> tuple[DataFrame, Observation]:
    """Return the usable rows and an observation that counts the dropped rows in the same scan."""
    observation = Observation()
    observed_df = _flag_usable_rows(examples).observe(
        observation, expr("count_if(NOT usable) AS left_out")
    )
    return observed_df.where("usable").drop("usable"), observation


def _packed(rows: DataFrame, pack: Callable = pack_partition) -> DataFrame:
    block_values = BLOCK_VALUES.of(rows.sparkSession)
    burst_bytes = BURST_BYTES.of(rows.sparkSession)
    return rows.select(
        spark_partition_id().alias("partition"),
        "shard_id",
        "is_split",
        *_CONTENT_COLUMNS,
    ).mapInArrow(
        lambda batches: buffer_results(pack(iter(batches), block_values), burst_bytes),
        BLOCK_COLUMNS,
    )


def _cache_blocks(
    blocks: DataFrame, space: FeatureSpace, by: Sequence[str] = ()
) -> list[Row]:
    """Materialize the cache and return aggregate block statistics. Unpersist on failure or if there are no examples."""
    summary_df = blocks.persist().groupBy(*by).agg(*map(expr, _BLOCK_TOTALS))
    is_narrow = not space.sparse and space.dimension <= _MAX_UNMEASURED_DIMENSION
    try:
        with (
            arrow_batch_limit(blocks.sparkSession, UNMEASURED_BATCH_BYTES)
            if is_narrow
            else nullcontext()
        ):
            totals = summary_df.collect()
        if not any(row.examples for row in totals):
            raise NoExamplesError
    except BaseException:
        blocks.unpersist()
        raise
    return totals


def _finish(
    examples: Examples,
    optimizers: frozenset[str],
    blocks: DataFrame,
    summary: Row,
    left_out: int,
) -> TrainingSet:
    """Build a :class:`TrainingSet` from cached blocks.

    Repartitions if the input had far too few partitions, since one shuffle then speeds up every iteration.
    """
    spark = blocks.sparkSession
    level = logging.WARNING if left_out else logging.INFO
    log.log(level, "training on %d rows, %d left out", summary.examples, left_out)
    num_split_shards = (
        blocks.where("is_split").select("shard_id").distinct().count()
        if summary.split_blocks
        else 0
    )
    data = TrainingSet(
        blocks=blocks,
        space=examples.space,
        labels=examples.labels,
        optimizers=optimizers,
        scope=Scope(
            summary.examples,
            summary.whole_shards + num_split_shards,
            summary.first_shard,
        ),
        left_out=left_out,
        partitions=summary.partitions,
        split_shards=num_split_shards,
        split_blocks=summary.split_blocks,
    )
    target_partitions = min(
        estimate_num_partitions(spark, summary.numbers), summary.blocks
    )
    if (
        target_partitions <= 2 * data.partitions
        or summary.numbers <= SHARD_VALUES.of(spark) * data.partitions
    ):
        return data
    with data:
        return data.keyed_copy(target_partitions)
