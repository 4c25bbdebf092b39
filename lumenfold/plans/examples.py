"""Build labelled examples with cross-validation folds from the combined train and test readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.functions.scalars import price_to_label
from lumenfold.models.base import Examples
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.folds import (
    FOLD_SEED,
    assign_ordered_folds,
    modulo_fold,
    assign_shuffled_folds,
)
from lumenfold.operators.imputation import Medians, exact_medians
from lumenfold.operators.skew import KeySlices
from lumenfold.operators.steps import FeatureStep, apply_steps
from lumenfold.plans.features import Features, derive_features
from lumenfold.runtime import run_concurrently, materialize
from lumenfold.schema import (
    FILE_ORDER,
    LIGHT_COLS,
    N_FOLDS,
    PLACE_COL,
    PRICE_COL,
    YEAR_COL,
)

RAW_INPUTS = FeatureSet.of(YEAR_COL, *LIGHT_COLS)
IS_TRAIN = itemgetter("is_train")


def _with_labels(df: DataFrame) -> DataFrame:
    """Add ``label`` to training rows with a fold and a valid price; set ``fold`` to null elsewhere."""
    label = F.when(F.expr("is_train AND fold IS NOT NULL"), price_to_label(PRICE_COL))
    return df.withColumn("label", label).withColumn(
        "fold", F.expr("if(label IS NULL, NULL, fold)")
    )


def with_modulo_folds(readings_df: DataFrame) -> DataFrame:
    """Add labels and assign folds by place ID modulo the number of folds."""
    return _with_labels(readings_df.withColumn("fold", modulo_fold(PLACE_COL)))


def with_balanced_folds(
    readings_df: DataFrame, place_slices: KeySlices, n_folds: int, seed: int | None
) -> DataFrame:
    """Replace prices with labels and assign folds by randomly shuffling the training places.

    If ``seed`` is ``None``, places are assigned in order of first appearance in the training rows.
    The result is materialized.
    """
    train_df = readings_df.where("is_train")
    if seed is None:
        folds_df = assign_ordered_folds(train_df, PLACE_COL, "row_id", n_folds)
    else:
        folds_df = assign_shuffled_folds(train_df, PLACE_COL, n_folds, seed)
    joined_df = place_slices.attach(readings_df, folds_df.select(PLACE_COL, "fold"))
    return materialize(_with_labels(joined_df).drop(PRICE_COL))


def build_feature_examples(
    readings_df: DataFrame,
    feature_layout: FeatureSet | None = None,
    custom_steps: Sequence[FeatureStep] = (),
    n_folds: int = N_FOLDS,
    fold_seed: int | None = FOLD_SEED,
) -> tuple[Examples, Features]:
    """Build examples with all feature families as inputs, aligned to ``feature_layout`` if given."""
    place_slices = KeySlices.plan(readings_df, PLACE_COL, FILE_ORDER)
    features, labelled_df = run_concurrently(
        readings_df.sparkSession,
        lambda: derive_features(readings_df, place_slices, own_steps=custom_steps),
        lambda: with_balanced_folds(readings_df, place_slices, n_folds, fold_seed),
    )
    if feature_layout is not None:
        features = features.arranged_as(feature_layout)
    add_custom_columns = partial(apply_steps, steps=custom_steps)
    return (
        Examples(
            labelled_df, features.found, features.batches, n_folds, add_custom_columns
        ),
        features,
    )


def reassign_folds(
    examples: Examples, features: Features, n_folds: int, seed: int | None
) -> Examples:
    """Assign new folds to a result of :func:`build_feature_examples`, reusing its stored features."""
    labelled_df = with_balanced_folds(features.readings, features.places, n_folds, seed)
    return examples.with_rows(labelled_df, n_folds)


def training_medians(examples: Examples) -> Medians:
    """Compute the exact median of each input over all training rows, including unlabelled ones."""
    return exact_medians(
        examples.batches(["is_train"]).where(IS_TRAIN), examples.inputs
    )


def impute_medians(examples: Examples) -> Examples:
    """Replace missing and infinite inputs with the training medians."""
    return examples.with_inputs(
        examples.inputs.filled(training_medians(examples).fill_values)
    )
