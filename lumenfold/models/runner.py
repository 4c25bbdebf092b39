"""Cross-validation runner: fit a learner, save its models and predictions, and reuse them on restart."""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lumenfold import __version__
from lumenfold.models.base import Examples, FoldModels, Learner
from lumenfold.sources import storage
from lumenfold.sources.journal import CheckpointLog
from lumenfold.sources.tables import write_table
from lumenfold.sources.versions import VersionedDirectory

_PREDICTION_SCHEMA = (
    "is_train boolean, row_id bigint, fold int, label double, prediction double"
)


def cross_predict(learner: Learner, examples: Examples) -> DataFrame:
    """Return out-of-fold predictions for labelled rows and fold averages for evaluation rows."""
    return learner.fit(examples).predict(examples)


def fit_and_save(
    learner: Learner,
    examples: Examples,
    folder: str,
    journal: CheckpointLog | None = None,
) -> FoldModels:
    """Fit the fold models and save them with the learner's settings in the new directory ``folder``."""
    spark = examples.rows.sparkSession
    models = learner.resume(examples, journal)
    models.save(spark, folder)
    storage.write_json(spark, f"{folder}/settings.json", learner.settings())
    return models


@dataclass(frozen=True)
class ModelRun:
    """A completed training run, with its saved out-of-fold and evaluation predictions.

    ``score`` is the root mean squared error over the ``n_scored`` rows with an observed label.
    ``version`` names the run's subdirectory, which later runs never modify.
    """

    models: FoldModels
    predictions: DataFrame
    version: str
    reused: bool
    n_scored: int
    n_predicted: int
    score: float | None

    @classmethod
    def scored(
        cls, models: FoldModels, predictions: DataFrame, version: str, reused: bool
    ) -> ModelRun:
        """Build a run, computing its row counts and RMSE from ``predictions``."""
        metrics_df = predictions.selectExpr(
            "count_if(is_train)",
            "count_if(NOT is_train)",
            "sqrt(avg(if(is_train, pow(prediction - label, 2), NULL)))",
        )
        return cls(models, predictions, version, reused, *metrics_df.first())


def _fingerprint(learner: Learner, examples: Examples) -> str:
    """Hash the library version, learner settings, feature names, fold count and data checksum."""
    key_parts = [
        learner.settings(),
        examples.inputs.names,
        examples.n_folds,
        examples.checksum,
    ]
    return hashlib.sha256(
        json.dumps([__version__, *key_parts], sort_keys=True).encode()
    ).hexdigest()


def _matches_manifest(manifest: dict[str, Any], run_key: dict[str, Any]) -> bool:
    """Check whether ``manifest`` has the same fingerprint and fill values as ``run_key``.

    Fill values are compared with a tolerance, since many are medians of derived features.
    """
    saved = manifest.get("fill_values", {})
    current = run_key["fill_values"]
    return (
        manifest["fingerprint"] == run_key["fingerprint"]
        and saved.keys() == current.keys()
        and all(
            math.isclose(saved[name], current[name], rel_tol=1e-7, abs_tol=1e-9)
            for name in current
        )
    )


def load_run(
    spark: SparkSession, learner: Learner, folder: str, version: str
) -> ModelRun:
    """Load a run that :func:`run_model` completed in ``folder``."""
    run_dir = f"{folder}/{version}"
    predictions = spark.read.schema(_PREDICTION_SCHEMA).parquet(
        f"{run_dir}/predictions"
    )
    return ModelRun.scored(
        learner.load(spark, run_dir), predictions, version, reused=True
    )


def journal_folder(folder: str) -> str:
    """Return the directory where :func:`run_model` checkpoints an in-progress fit in ``folder``."""
    return f"{folder}/journal"


def run_model(
    learner: Learner,
    examples: Examples,
    folder: str,
    force: bool = False,
    journal: CheckpointLog | None = None,
) -> ModelRun:
    """Fit, predict, score and save in ``folder``, or reuse a matching completed run.

    A run is complete only once its manifest is published, which happens last. An interrupted fit
    resumes from the checkpoint log ``journal``, by default the one in :func:`journal_folder`.
    Completed runs and checkpoints are reused only if the settings, rows, features and fill values
    match, and never when ``force`` is set.
    """
    spark = examples.rows.sparkSession
    versions = VersionedDirectory(spark, folder)
    fill_values = dict(examples.inputs.fill_values)
    run_key = {
        "fingerprint": _fingerprint(learner, examples),
        "fill_values": fill_values,
    }
    if (
        not force
        and (manifest := versions.latest())
        and _matches_manifest(manifest, run_key)
    ):
        return load_run(spark, learner, folder, manifest["version"])

    journal = journal or CheckpointLog(spark, journal_folder(folder))
    if (
        force
        or journal.header is None
        or not _matches_manifest(journal.header, run_key)
    ):
        journal.start_over({**run_key, "settings": learner.settings()})
    version = versions.new_name()
    run_dir = f"{folder}/{version}"
    models = fit_and_save(learner, examples, run_dir, journal)
    predictions = write_table(models.predict(examples), run_dir, "predictions")
    versions.publish({"version": version, **run_key})
    return ModelRun.scored(models, predictions, version, reused=False)
