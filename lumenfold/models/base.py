"""Input datasets and base classes shared by all learners."""

from __future__ import annotations

import copy
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.operators.batches import Batches, group_indices
from lumenfold.operators.feature_set import FeatureSet, SharedMatrix
from lumenfold.operators.stored_batches import StoredBatches
from lumenfold.runtime import SharedCache, memoize
from lumenfold.schema import TRAIN_ONLY_FOLD, N_FOLDS, ROW_KEY
from lumenfold.sources.journal import CheckpointLog

PREDICTION_PASSTHROUGH_COLUMNS = (*ROW_KEY, "fold", "label")

# Session config for the maximum size of a fitted model broadcast to every Python worker.
MAX_MODEL_BYTES_KEY = "spark.lumenfold.maxModelBytes"
MAX_MODEL_BYTES = 2**30

FeatureExpander = Callable[[DataFrame], DataFrame | Batches]


def get_fold_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return the ``fold`` column of a batch. Rows with a null fold are never held out."""
    return batch["fold"].fill_null(TRAIN_ONLY_FOLD).to_numpy()


def _as_batches(data: DataFrame | Batches) -> Batches:
    return data if isinstance(data, Batches) else Batches.of(data, data.columns)


def _checksum(data: DataFrame | Batches, exact: Sequence[str]) -> list[int]:
    """Return the row count and an order-independent hash of the rows.

    Doubles not in ``exact`` are hashed as floats because their low-order bits vary between runs.
    """
    df = data.rows() if isinstance(data, Batches) else data
    downcasts = {"double": "float", "array<double>": "array<float>"}
    hash_cols = (
        F.col(sql.quote_identifier(name)).cast(
            dtype if name in exact else downcasts.get(dtype, dtype)
        )
        for name, dtype in sorted(df.dtypes)
    )
    return list(df.select(F.count("*"), F.bit_xor(F.xxhash64(*hash_cols))).first())


class Examples:
    """A dataset of rows for training and prediction.

    ``df`` has ``is_train``, ``row_id``, ``fold`` and ``label``; the last two are either both set or
    both null. Labelled rows train the model of every fold except their own. Labelled rows and
    evaluation rows get predictions; unlabelled training rows only provide context for
    ``feature_expander``.

    ``feature_expander`` adds any ``inputs`` missing from the rows, and its result is materialized
    once. Saved models are reused only if all the added features are unchanged. When most of them
    are derived deterministically from the rows, ``checksum_expander`` can add just the remaining
    ones, which are much cheaper to compare.

    Learners use ``cache`` to share results derived from these rows and labels. ``lasting_cache``
    holds results that depend only on the stored inputs, and is shared across labels and folds.
    """

    key: Sequence[str] = ROW_KEY

    def __init__(
        self,
        df: DataFrame,
        inputs: FeatureSet,
        feature_expander: FeatureExpander | None = None,
        n_folds: int = N_FOLDS,
        checksum_expander: FeatureExpander | None = None,
    ):
        self.inputs = inputs
        self.n_folds = n_folds
        self.lasting_cache = SharedCache()
        self._widen = feature_expander
        self._own_columns = checksum_expander or feature_expander
        self._readings = set(df.columns) - {*self.key, "fold", "label"}
        self._to_close = ExitStack()
        self._stored = memoize(lambda: self._store(_as_batches(feature_expander(df))))
        self._take(df, lambda: self._stored().batches)

    def _store(self, batches: Batches) -> StoredBatches:
        return self._to_close.enter_context(
            closing(StoredBatches(self._arranged(batches), self.key))
        )

    def close(self) -> None:
        """Release the stored features for all views. Save any predictions before calling this."""
        self._to_close.close()

    def _take(self, df: DataFrame, get_feature_batches: Callable[[], Batches]) -> None:
        expander = self._own_columns
        self.rows = df
        self.cache = SharedCache()
        self._wide_batches = memoize(get_feature_batches)
        self._checksum = memoize(
            lambda: _checksum(expander(df) if expander else df, exact=df.columns)
        )

    @staticmethod
    def _arranged(batches: Batches) -> Batches:
        """Sort each batch so that every subset used by learners is a contiguous range of rows."""

        def argsort_by_split_and_fold(batch: pa.RecordBatch) -> np.ndarray:
            return np.lexsort(
                [get_fold_ids(batch), ~batch["is_train"].to_numpy(zero_copy_only=False)]
            )

        return batches.pick(argsort_by_split_and_fold)

    def with_inputs(self, inputs: FeatureSet) -> Examples:
        """Return a view of the same rows with different inputs. Views share the stored features."""
        view = copy.copy(self)
        view.inputs = inputs
        return view

    def with_rows(self, df: DataFrame, n_folds: int | None = None) -> Examples:
        """Return a view of the same readings with different labels, folds or additional columns.

        Features are not recomputed: the new columns are attached to the stored feature rows.
        """
        view = copy.copy(self)
        new_columns_df = df.drop(*self._readings)
        view.n_folds = n_folds or self.n_folds
        view._take(df, lambda: self._stored().with_columns(new_columns_df))
        return view

    def count_widened(self) -> int:
        """Materialize the expanded features if necessary and return their row count."""
        return self._stored().count()

    @property
    def _needs_widening(self) -> bool:
        return self._widen is not None and not set(self.inputs.columns) <= set(
            self.rows.columns
        )

    @property
    def has_stored_inputs(self) -> bool:
        """Whether all inputs are in the stored feature rows, whose values and order are fixed."""
        added_cols = set(self.rows.columns) - self._readings
        return self._needs_widening and added_cols.isdisjoint(self.inputs.columns)

    @property
    def _frame(self) -> DataFrame:
        return self._wide_batches().rows() if self._needs_widening else self.rows

    @property
    def checksum(self) -> list[int]:
        """An order-independent checksum of the rows and the features added for checksumming."""
        return self._checksum()

    @property
    def labels(self) -> DataFrame:
        """The labelled rows, without feature expansion."""
        return self.rows.where("label IS NOT NULL")

    @property
    def training(self) -> DataFrame:
        """The labelled rows, with their input features."""
        return self._frame.where("label IS NOT NULL")

    @property
    def wanted(self) -> DataFrame:
        """The rows to predict, with their input features."""
        return self._frame.where("label IS NOT NULL OR NOT is_train")

    def batches(self, keep: Sequence[str] = PREDICTION_PASSTHROUGH_COLUMNS) -> Batches:
        """Return all rows as batches for NumPy, with at least the input and ``keep`` columns."""
        if self._needs_widening:
            return self._wide_batches()
        return Batches.of(self.rows, [*keep, *self.inputs.columns])

    def training_batches(self) -> Batches:
        """Return :attr:`training` as batches for NumPy."""
        return self.batches().where(lambda batch: batch["label"].is_valid())

    def wanted_batches(self, keep: Sequence[str]) -> Batches:
        """Return :attr:`wanted` as batches for NumPy."""
        return self.batches([*keep, *PREDICTION_PASSTHROUGH_COLUMNS]).where(
            lambda batch: pc.or_(
                batch["label"].is_valid(), pc.invert(batch["is_train"])
            )
        )


class InferenceExamples(Examples):
    """Inference rows with an arbitrary ``key``, all predicted by averaging the fold models.

    Set ``stored`` to false to skip materializing features that only one model reads.
    """

    def __init__(
        self,
        df: DataFrame,
        feature_expander: FeatureExpander | None = None,
        key: Sequence[str] = ROW_KEY,
        stored: bool = True,
    ):
        self.key = key
        super().__init__(
            df.withColumn("fold", F.expr("int(NULL)")), FeatureSet(), feature_expander
        )
        if not stored:
            self._take(self.rows, lambda: _as_batches(feature_expander(self.rows)))

    @staticmethod
    def _arranged(batches: Batches) -> Batches:
        return batches

    @property
    def wanted(self) -> DataFrame:
        return self._frame

    def wanted_batches(self, keep: Sequence[str]) -> Batches:
        return self.batches([*keep, "fold"])


class FoldModels(ABC):
    """One fitted model for each fold that had training rows."""

    @abstractmethod
    def predict(
        self, examples: Examples, keep: Sequence[str] = PREDICTION_PASSTHROUGH_COLUMNS
    ) -> DataFrame:
        """Return the ``keep`` columns and a ``prediction`` column.

        Rows with a non-negative ``fold`` are predicted by that fold's model, and all other rows by
        the mean of all models. The prediction is null if no model is available.
        """

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save everything needed for inference, including imputation values."""


class Learner(ABC):
    """Base class for fitting fold models. Subclasses are dataclasses of their hyperparameters."""

    @abstractmethod
    def fit(self, examples: Examples) -> FoldModels:
        """Fit each fold's model on the labelled rows of all other folds."""

    def resume(
        self, examples: Examples, checkpoint_log: CheckpointLog | None
    ) -> FoldModels:
        """Like :meth:`fit`. Long-running learners resume from and append to ``checkpoint_log``."""
        return self.fit(examples)

    @abstractmethod
    def load(self, spark: SparkSession, path: str) -> FoldModels:
        """Load models that this learner fitted and saved."""

    def settings(self) -> dict[str, Any]:
        """Return the fit settings as JSON values. Saved models are reused only if these match."""
        return {"learner": type(self).__name__, **asdict(self)}


class MatrixModels(FoldModels):
    """Fold models that predict from a NumPy matrix of ``inputs``, batch by batch.

    Model size depends on the hyperparameters, not on the size of the data.
    """

    inputs: FeatureSet

    def shared(self, spark: SparkSession) -> Broadcast:
        """Return a broadcast of these models, created once after a size check.

        The broadcast is released along with the models.
        """
        sc = spark.sparkContext
        app_id, broadcast = vars(self).get("_shared", (None, None))
        if app_id != sc.applicationId:
            buffers = []
            n_bytes = len(
                pickle.dumps(self, protocol=5, buffer_callback=buffers.append)
            )
            n_bytes += sum(buffer.raw().nbytes for buffer in buffers)
            if n_bytes > int(spark.conf.get(MAX_MODEL_BYTES_KEY, str(MAX_MODEL_BYTES))):
                raise ValueError(
                    f"The models take {n_bytes} bytes, over {MAX_MODEL_BYTES_KEY}."
                )
            broadcast = sc.broadcast(self)
            vars(self)["_shared"] = sc.applicationId, broadcast
        return broadcast

    def __getstate__(self) -> dict[str, Any]:
        return {name: value for name, value in vars(self).items() if name != "_shared"}

    @property
    @abstractmethod
    def folds(self) -> list[int]:
        """The folds that have a model."""

    @abstractmethod
    def predict_fold(self, fold: int, matrix: np.ndarray) -> np.ndarray:
        """Return the predictions of one fold's model."""

    def _matrix(self, batch: pa.RecordBatch) -> np.ndarray | SharedMatrix:
        return self.inputs.matrix(batch)

    def _predict_batch(self, batch: pa.RecordBatch) -> pa.Array:
        matrix = self._matrix(batch)
        predictions = np.full(batch.num_rows, np.nan)
        for row_fold, indices in group_indices(get_fold_ids(batch)).items():
            if model_folds := [
                fold for fold in self.folds if row_fold in (fold, TRAIN_ONLY_FOLD)
            ]:
                features = matrix[indices]
                predictions[indices] = np.mean(
                    [self.predict_fold(f, features) for f in model_folds], axis=0
                )
        return pa.array(predictions, from_pandas=True)

    def predict(
        self, examples: Examples, keep: Sequence[str] = PREDICTION_PASSTHROUGH_COLUMNS
    ) -> DataFrame:
        broadcast = self.shared(examples.rows.sparkSession)
        batches = examples.with_inputs(self.inputs).wanted_batches(keep)
        return batches.derive(
            keep, lambda b: [broadcast.value._predict_batch(b)], "prediction double"
        )
