"""Distributed tree training: the binned rows, and the member states co-partitioned with them.

Only tree training uses RDDs: the blocks are NumPy arrays that are read thousands of times, and a
DataFrame would copy them through its row format and plan a new query for each pass.
"""

from __future__ import annotations

import copy
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lumenfold.models.base import Examples
from lumenfold.models.trees.binning import FeatureBins
from lumenfold.models.trees.blocks import (
    Block,
    build_binned_blocks,
    gathered,
    build_label_blocks,
    sample_rows,
)
from lumenfold.models.trees.recipes import MemberConfig, MemberState
from lumenfold.models.trees.tree import PackedTrees
from lumenfold.operators.batches import Batches
from lumenfold.runtime import (
    CheckpointManager,
    return_free_memory,
    get_shared_dir,
    cleanup_shuffle_files,
)
from lumenfold.sources import storage

# Session config for the maximum size of a binned table that is replicated across tasks. A row takes
# up to a byte per feature, plus ROW_BYTES for its label, scores and derivatives.
MAX_REPLICATED_BYTES_CONF = "spark.lumenfold.maxCopiedBinBytes"
MAX_REPLICATED_BYTES = 2**27
ROW_BYTES = 128
MAX_REPLICAS = 32
# The scores are checkpointed after this many updates, which bounds the cost of a lost executor.
CHECKPOINT_INTERVAL = 10
# Below this many rows, workers use little memory, so a separate job for the scores is not worth it.
SETTLE_FROM_ROWS = 60_000

MemberStates = Mapping[MemberConfig, MemberState]


def _unbatched(values: RDD) -> RDD:
    """Disable batched serialization; otherwise ``zip`` copies both RDDs through Python."""
    return values._reserialize(CPickleSerializer())


def _free_memory_after(values: Iterable) -> Iterator:
    yield from values
    return_free_memory()


def _cached(values: RDD, checkpoint: bool = False) -> RDD:
    values = _unbatched(values.mapPartitions(_free_memory_after))
    if checkpoint:
        # Unlike a mapped RDD, a union does not keep its parent RDDs alive in Python.
        values = values.context.union([values])
        values.checkpoint()
    return values.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _packed(rows: Batches, to_blocks: Callable[..., Iterator[Block]]) -> DataFrame:
    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in to_blocks(batches):
            yield pa.record_batch(
                {"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]}
            )

    return rows.map(serialize_blocks, "block binary")


def _replicate(packed: DataFrame, n_replicas: int) -> RDD:
    """Return ``n_replicas`` partitions that each hold all of ``packed`` as one block."""

    def merge_blocks(rows: Iterable[Row]) -> Iterator[Block]:
        yield Block.joined([pickle.loads(row.block) for row in rows])

    replicated_df = packed.withColumn(
        "copy", F.expr(f"explode(sequence(0, {n_replicas - 1}))")
    )
    return replicated_df.repartitionById(n_replicas, "copy").rdd.mapPartitions(
        merge_blocks
    )


class BinnedRows:
    """The ``n_rows`` labelled training rows, binned, cached and checkpointed until closed.

    Any number of fits can read them concurrently. If they are small enough, they are replicated to
    every partition and ``is_copied`` is true. Labels and folds come from the ``labelled`` table.
    """

    def __init__(self, examples: Examples, n_bins: int, n_rows: int):
        self.spark = spark = examples.rows.sparkSession
        batches = examples.training_batches()
        inputs = examples.inputs
        self.bins = bins = FeatureBins.fit(batches, inputs, n_bins)
        max_bytes = int(
            spark.conf.get(MAX_REPLICATED_BYTES_CONF, str(MAX_REPLICATED_BYTES))
        )
        self.labelled, self.n_rows = examples.rows, n_rows
        self._n_copies = min(spark.sparkContext.defaultParallelism, MAX_REPLICAS)
        get_shared_dir(spark)
        packed = _packed(
            batches, partial(build_binned_blocks, inputs=inputs, bins=bins)
        )
        available_bytes = max_bytes - n_rows * ROW_BYTES
        n_bytes = n_rows * len(inputs.names)
        with closing(CheckpointManager()) as checkpoints:
            if may_fit := 0 < available_bytes < n_bytes:
                # Rows share most of their bins, so the actual size may still be within the limit.
                packed = checkpoints.materialize(packed)
                (n_bytes,) = packed.selectExpr("sum(length(block))").first()
            self.is_copied = n_bytes <= available_bytes
            self._hold(self._laid_out(packed))
        if may_fit and self.is_copied:
            cleanup_shuffle_files(spark, n_rows * self._n_copies)

    def _laid_out(self, packed: DataFrame) -> RDD:
        if self.is_copied:
            return _replicate(packed, self._n_copies)
        return packed.rdd.map(lambda row: pickle.loads(row.block))

    def _hold(self, blocks: RDD) -> None:
        self.blocks = _cached(blocks, checkpoint=True)
        # Count in the JVM so that the Python workers do not have to read the blocks.
        self.blocks._jrdd.count()

    def relabelled(self, examples: Examples) -> BinnedRows:
        """Return the same bins with the labels and folds of ``examples``; close it separately.

        ``examples`` must label the same rows of the same stored batches, so that its blocks can be
        zipped with these without a shuffle. Sketches and bins are not recomputed.
        """
        result = copy.copy(self)
        labels = self._laid_out(
            _packed(examples.training_batches(), build_label_blocks)
        )
        result.labelled = examples.rows
        result._hold(
            self.blocks.zip(_unbatched(labels)).map(
                lambda pair: Block.labelled_like(*pair)
            )
        )
        return result

    def thinned(self, factor: int) -> BinnedRows:
        """Return a 1-in-``factor`` row sample of a non-replicated table; close it separately."""
        sample = copy.copy(self)
        parallelism = self.blocks.context.defaultParallelism
        n_partitions = max(parallelism, self.blocks.getNumPartitions() // factor)
        sampled_blocks = self.blocks.mapPartitions(partial(sample_rows, factor))
        sample._hold(sampled_blocks.coalesce(n_partitions).mapPartitions(gathered))
        return sample

    def close(self) -> None:
        """Unpersist the blocks and delete their checkpoint."""
        self.blocks.unpersist()
        storage.delete_scratch_dir(self.spark, self.blocks.getCheckpointFile())


def _apply_trees(
    trees: Mapping[MemberConfig, PackedTrees],
    task: int,
    block: Block,
    standings: MemberStates,
) -> MemberStates:
    return {
        cfg: standings.get(cfg, MemberState()).after(new_trees, block, cfg)
        for cfg, new_trees in trees.items()
    }


def _merge_errors(first: Mapping, second: Mapping) -> dict[MemberConfig, np.ndarray]:
    return {
        config: first.get(config, 0) + second.get(config, 0)
        for config in first | second
    }


class Trainer(ABC):
    """Context manager that trains ensemble members on binned rows.

    Member states are a second RDD that is zipped with the blocks. Adding trees rewrites only that
    RDD, and only for the members that received trees. All thresholds are bin indices.
    """

    def __init__(self, rows: BinnedRows):
        self._spark = rows.spark
        self._blocks = rows.blocks
        self._n_features, self._n_bins = rows.bins.edges.shape
        self._standings: RDD | None = None
        self._superseded: list[RDD | None] = []
        self._checkpoint: str | None = None
        self._n_changes = 0
        self._settles = rows.n_rows >= SETTLE_FROM_ROWS

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *_) -> None:
        for states_rdd in filter(None, [*self._superseded, self._standings]):
            states_rdd.unpersist()
        self._keep_only_checkpoint(None)

    @abstractmethod
    def grow(
        self, tree_ranges: Mapping[MemberConfig, range]
    ) -> dict[MemberConfig, PackedTrees]:
        """Grow and add the trees with the given indices for each member."""

    def replay(self, trees: Mapping[MemberConfig, PackedTrees]) -> None:
        """Add previously trained trees to the member states."""
        self._add(trees)
        self._standings._jrdd.count()
        self._free_superseded()

    def errors(self) -> dict[MemberConfig, np.ndarray]:
        """Return the squared validation error per tree count for the members updated last."""
        self._settle()
        block_errors = self._standings.map(
            lambda states: {cfg: s.errors for cfg, s in states.items()}
        )
        totals = block_errors.treeReduce(_merge_errors)
        self._free_superseded()
        return totals

    def _add(self, trees: Mapping[MemberConfig, PackedTrees]) -> None:
        self._change(self._adding(trees))

    def _adding(
        self, trees: Mapping[MemberConfig, PackedTrees]
    ) -> Callable[..., MemberStates]:
        return partial(_apply_trees, trees)

    def _settle(self) -> None:
        """Materialize new states in their own job; a task also reading them needs two workers."""
        if self._settles and self._superseded:
            self._standings._jrdd.count()
            self._free_superseded()

    def _with_standings(self) -> RDD:
        self._settle()
        if self._standings is None:
            return self._blocks.map(lambda block: (block, {}))
        return self._blocks.zip(self._standings)

    def _change(
        self, update_fn: Callable[[int, Block, MemberStates], MemberStates]
    ) -> None:
        """Lazily derive new states from each partition index, block and current states."""
        updated_rdd = self._with_standings().mapPartitionsWithIndex(
            lambda task, pairs: (update_fn(task, *pair) for pair in pairs)
        )
        self._superseded.append(self._standings)
        self._n_changes += 1
        self._standings = _cached(
            updated_rdd, checkpoint=self._n_changes % CHECKPOINT_INTERVAL == 0
        )

    def _free_superseded(self) -> None:
        """Release superseded states. Call only after a job has materialized the current ones."""
        if self._superseded and self._standings.isCheckpointed():
            self._keep_only_checkpoint(self._standings.getCheckpointFile())
        for states_rdd in filter(None, self._superseded):
            states_rdd.unpersist()
        self._superseded.clear()

    def _keep_only_checkpoint(self, latest_path: str | None) -> None:
        """Delete this fit's previous state checkpoint, which is no longer read."""
        if self._checkpoint not in (None, latest_path):
            storage.delete_scratch_dir(self._spark, self._checkpoint)
        self._checkpoint = latest_path
