"""Prediction, persistence and reporting for fitted tree ensembles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lumenfold.models.base import Examples, MatrixModels, get_fold_ids
from lumenfold.models.trees.losses import LOSSES
from lumenfold.models.trees.tree import LEAF, PackedTrees, Tree
from lumenfold.operators.feature_set import FeatureSet, SharedMatrix
from lumenfold.sources import storage
from lumenfold.sources.tables import create_small_df

_MEMBER_SCHEMA = pa.schema(
    {
        "fold": pa.int32(),
        "seed": pa.int32(),
        "start": pa.float64(),
        "ends": pa.list_(pa.int64()),
        "feature": pa.list_(pa.int32()),
        "threshold": pa.list_(pa.float64()),
        "missing_right": pa.list_(pa.bool_()),
        "left": pa.list_(pa.int32()),
        "value": pa.list_(pa.float64()),
        "gain": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class Member:
    """A base score and the trees added to it: one seed's booster, or one tree of a forest."""

    fold: int
    seed: int
    start: float
    trees: PackedTrees


def members_to_table(members: Iterable[Member]) -> pa.Table:
    """Serialize members to an Arrow table with one row each and node fields as array columns."""
    rows = (
        (m.fold, m.seed, m.start, m.trees.ends, *vars(m.trees.nodes).values())
        for m in members
    )
    records = [dict(zip(_MEMBER_SCHEMA.names, row)) for row in rows]
    return pa.Table.from_pylist(records, _MEMBER_SCHEMA)


def members_from_table(table: pa.Table) -> list[Member]:
    """Deserialize members from a table created by :func:`members_to_table`."""
    return [
        Member(int(fold), int(seed), float(base_score), PackedTrees(Tree(*nodes), ends))
        for fold, seed, base_score, ends, *nodes in zip(
            *(column.to_numpy() for column in table.columns)
        )
    ]


@dataclass(frozen=True)
class TreeModels(MatrixModels):
    """The ensemble members of all folds. Each fold's model averages its members' predictions.

    After an early stopping search, ``watch_rmse`` holds each fold's validation RMSE by tree count,
    starting at 0. ``n_reused`` is the number of trees restored from an interrupted fit.
    """

    inputs: FeatureSet
    loss: str
    members: list[Member]
    watch_rmse: dict[int, list[float]] = field(default_factory=dict)
    n_reused: int = 0

    @property
    def folds(self) -> list[int]:
        return sorted({member.fold for member in self.members})

    def _members_of(self, fold: int) -> list[Member]:
        return [member for member in self.members if member.fold == fold]

    def _packed(self, fold: int) -> tuple[np.ndarray, np.ndarray, PackedTrees]:
        """Return the base scores, tree counts and concatenated trees of a fold's members."""
        members = self._members_of(fold)
        base_scores = [[m.start] for m in members]
        counts = [len(m.trees) for m in members]
        return (
            np.array(base_scores),
            np.array(counts),
            PackedTrees.joined([m.trees for m in members]),
        )

    def _matrix(self, batch: pa.RecordBatch) -> SharedMatrix:
        return SharedMatrix(
            list(self.inputs.families(batch)), np.arange(batch.num_rows)
        )

    def predict_fold(self, fold: int, matrix: np.ndarray | SharedMatrix) -> np.ndarray:
        base_scores, counts, trees = self._packed(fold)
        scores = base_scores.repeat(len(matrix), axis=1)
        offsets = (counts.cumsum() - counts)[counts > 0]
        for rows, values in trees.leaf_values(matrix):
            scores[counts > 0, rows] += np.add.reduceat(values, offsets)
        return LOSSES[self.loss].output(scores).mean(axis=0)

    def explain_fold(self, fold: int, matrix: np.ndarray) -> tuple[float, np.ndarray]:
        """Return a fold's baseline (mean member score before any split) and feature contributions."""
        return self.explain_folds([fold], matrix)

    def explain_folds(
        self, folds: Sequence[int], matrix: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Average :meth:`explain_fold` over ``folds`` in a single traversal of all their trees."""
        baseline, scaled_trees = 0.0, []
        for base_scores, _, trees in map(self._packed, folds):
            nodes = trees.nodes
            divisor = len(base_scores) * len(folds)
            baseline += (base_scores.sum() + trees.root_values.sum()) / divisor
            scaled_trees.append(
                replace(trees, nodes=replace(nodes, value=nodes.value / divisor))
            )
        return baseline, PackedTrees.joined(scaled_trees).effects(matrix)

    def _staged_predictions(self, fold: int, matrix: np.ndarray) -> Iterator[tuple]:
        """Yield each chunk of rows with its predictions at every tree count."""
        base_scores, counts, trees = self._packed(fold)
        for rows, values in trees.leaf_values(matrix):
            increments = np.zeros((len(counts), counts.max() + 1, values.shape[1]))
            increments[:, 0] = base_scores
            increments[:, 1:][np.arange(counts.max()) < counts[:, None]] = values
            yield rows, LOSSES[self.loss].output(increments.cumsum(axis=1)).mean(axis=0)

    def save(self, spark: SparkSession, folder: str) -> None:
        spark.createDataFrame(members_to_table(self.members)).write.parquet(
            f"{folder}/members"
        )
        metadata = {
            "inputs": asdict(self.inputs),
            "loss": self.loss,
            "tree_counts": self.tree_counts,
            "watch_rmse": self.watch_rmse,
        }
        storage.write_json(spark, f"{folder}/ensemble.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModels:
        """Load models written by :meth:`save`."""
        metadata = storage.read_json(spark, f"{folder}/ensemble.json")
        members_df = spark.read.schema(from_arrow_schema(_MEMBER_SCHEMA)).parquet(
            f"{folder}/members"
        )
        members = sorted(
            members_from_table(members_df.toArrow()),
            key=lambda member: (member.fold, member.seed),
        )
        validation_rmse = {
            int(fold): errors for fold, errors in metadata["watch_rmse"].items()
        }
        return cls(
            FeatureSet(**metadata["inputs"]), metadata["loss"], members, validation_rmse
        )

    @property
    def tree_counts(self) -> dict[int, int]:
        """Maximum member tree count per fold. With early stopping, all members have this many."""
        return {
            fold: max(len(m.trees) for m in self._members_of(fold))
            for fold in self.folds
        }

    @property
    def n_trees(self) -> int:
        """Total number of trees across all folds and seeds."""
        return sum(len(member.trees) for member in self.members)

    def search_report(self, predictions: DataFrame, n_folds: int) -> DataFrame:
        """Report each fold's early stopping errors, selected tree count, row counts and RMSE.

        ``predictions`` must come from these models. ``n_train`` counts the labelled rows outside
        the fold, and ``validation_rmse`` is computed over the ``n_scored`` rows inside it.
        """
        agg_exprs = "count(*) AS n", "sqrt(avg(pow(prediction - label, 2))) AS rmse"
        metrics_df = (
            predictions.where("label IS NOT NULL")
            .groupBy("fold")
            .agg(*map(F.expr, agg_exprs))
        )
        fold_metrics = {row.fold: (row.n, row.rmse) for row in metrics_df.collect()}
        n_labelled = sum(n for n, _ in fold_metrics.values())
        rows = []
        for fold in range(n_folds):
            n_scored, rmse = fold_metrics.get(fold, (0, None))
            search_result = self.watch_rmse.get(fold, []), self.tree_counts.get(fold, 0)
            rows.append((fold, *search_result, n_labelled - n_scored, n_scored, rmse))
        schema = (
            "fold int, watch_rmse array<double>, n_trees int, n_train long, n_scored long,"
            " validation_rmse double"
        )
        return create_small_df(predictions.sparkSession, rows, schema)

    def importance(self, spark: SparkSession, n_folds: int) -> DataFrame:
        """Return per-fold feature importance: each feature's share of total gain, and its rank."""
        feature_names = self.inputs.names
        rows = []
        for fold in range(n_folds):
            gains = np.zeros(len(feature_names))
            for nodes in (member.trees.nodes for member in self._members_of(fold)):
                is_split = nodes.feature != LEAF
                np.add.at(gains, nodes.feature[is_split], nodes.gain[is_split])
            gain_shares = (gains / (gains.sum() or 1.0)).tolist()
            ranked = sorted(
                zip(feature_names, gain_shares), key=lambda pair: (-pair[1], pair[0])
            )
            rows += [(fold, *pair, rank) for rank, pair in enumerate(ranked, start=1)]
        schema = "fold int, feature string, gain_share double, gain_rank int"
        return create_small_df(spark, rows, schema)

    def _staged_errors(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        labels = batch["label"].to_numpy()
        matrix = self.inputs.matrix(batch)
        for fold in self.folds:
            subset_masks = (get_fold_ids(batch) == fold)[:, None] == [False, True]
            chunks = self._staged_predictions(fold, matrix)
            errors = sum(
                (preds - labels[rows]) ** 2 @ subset_masks[rows]
                for rows, preds in chunks
            )
            n_trees, subset_index = np.indices(errors.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    "fold": np.full(errors.size, fold),
                    "n_trees": n_trees,
                    "held_out": subset_index == 1,
                    "n": subset_masks.sum(axis=0)[subset_index],
                    "error": errors.ravel(),
                }
            )

    def learning_curve(self, examples: Examples) -> DataFrame:
        """Compute training and validation RMSE per fold and tree count in a single pass.

        ``is_best`` marks the smallest tree count that reaches the fold's lowest validation RMSE.
        """
        broadcast_models = self.shared(examples.rows.sparkSession)

        def compute_staged_errors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from broadcast_models.value._staged_errors(batch)

        def rmse_expr(condition: str) -> str:
            return f"sqrt(try_divide(sum(if({condition}, error, 0)), sum(if({condition}, n, 0))))"

        window_spec = "PARTITION BY fold ORDER BY validation_rmse NULLS LAST, n_trees"
        return (
            examples.with_inputs(self.inputs)
            .training_batches()
            .map(
                compute_staged_errors,
                "fold long, n_trees long, held_out boolean, n long, error double",
            )
            .groupBy(F.expr("int(fold) AS fold"), F.expr("int(n_trees) AS n_trees"))
            .agg(
                F.expr(f"{rmse_expr('NOT held_out')} AS train_rmse"),
                F.expr(f"{rmse_expr('held_out')} AS validation_rmse"),
            )
            .selectExpr("*", f"row_number() OVER ({window_spec}) = 1 AS is_best")
        )
