"""Jobs that average, rank, analyse and stack the stored predictions of an earlier experiment."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions.scalars import price_to_label, nullify_non_finite
from lumenfold.models import presets
from lumenfold.models.base import Examples
from lumenfold.models.presets import QUICK_TREES
from lumenfold.models.ridge import Ridge
from lumenfold.models.runner import fit_and_save
from lumenfold.models.trees.ensemble import TreeModels
from lumenfold.models.trees.stopping import EarlyStopping
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.imputation import exact_medians
from lumenfold.plans.examples import impute_medians
from lumenfold.plans.features import STANDARD_FEATURES, derive_features
from lumenfold.plans.prediction_store import (
    RMSE_SQL,
    PredictionStore,
    average_predictions,
    column_names,
)
from lumenfold.plans.pseudo_labels import replace_pseudo_rows
from lumenfold.runtime import run_concurrently, materialize, new_run_path
from lumenfold.schema import (
    TRAIN_ONLY_FOLD,
    LIGHT_COLS,
    N_FOLDS,
    PLACE_COL,
    PRICE_COL,
    ROW_KEY,
    YEAR_COL,
)
from lumenfold.sources.keyed_table import KeyedTable
from lumenfold.sources.reports import write_price_files, write_score_file
from lumenfold.sources.tables import read_table, create_small_df, write_table

BASE_MODELS = ("forest", "gbm_count", "gbm_deep", "gbm_leaf", "kernel_bag", "linear")
BASE_INPUTS = FeatureSet.of(*BASE_MODELS)
STACKED_COLUMNS = ("row_id", "is_train", "fold", "label")
WEIGHTS_ALPHA = 10.0
# A stacker has few inputs and needs few trees, so it can validate on each remaining fold in turn.
EARLY_STOPPING_LEARNING_RATE = 0.2
EARLY_STOPPING = EarlyStopping(patience=6, n_trials=N_FOLDS - 1)


def read_store(spark: SparkSession, data_dir: str) -> PredictionStore:
    """Read the ``stored_rows`` and ``stored_predictions`` tables from ``data_dir``."""
    return PredictionStore(
        read_table(spark, data_dir, "stored_rows"),
        read_table(spark, data_dir, "stored_predictions"),
    )


def seed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's predictions across seeds into one prediction per row and fold."""
    averages_df = average_predictions(
        read_table(spark, data_dir, "stored_predictions"), "fold"
    )
    return averages_df.withColumnsRenamed(
        {"n_predictions": "n_replicas", "value": "prediction"}
    )


def leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the models by out-of-fold error against the observed prices, and write ``score.csv``."""
    output = output or new_run_path(spark, "leaderboard")
    board = read_store(spark, data_dir).leaderboard()
    write_score_file(spark, output, board.scores)
    return board.table(spark)


def seed_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seed's RMSE with its model's seed average, to show the gain from averaging."""
    store = read_store(spark, data_dir)
    replica_scores = store.errors("replica").groupBy("model", "replica")
    replica_scores = replica_scores.agg(
        F.expr("count(*) AS n_scored"), F.expr(f"{RMSE_SQL} AS replica_score")
    )
    model_scores = (
        store.errors().groupBy("model").agg(F.expr(f"{RMSE_SQL} AS model_score"))
    )
    return replica_scores.join(model_scores, "model")


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE, bias and rank per fold and per year, to show rank stability."""
    unpivot_expr = (
        f"stack(2, 'fold', fold, 'year', {YEAR_COL}) AS (slice_by, slice_value)"
    )
    window_spec = "PARTITION BY slice_by, slice_value ORDER BY score, model"
    return (
        read_store(spark, data_dir)
        .errors()
        .selectExpr("model", unpivot_expr, "error")
        .where("slice_value IS NOT NULL")
        .groupBy("model", "slice_by", "slice_value")
        .agg(
            *map(
                F.expr,
                ("count(*) AS n_scored", f"{RMSE_SQL} AS score", "avg(error) AS bias"),
            )
        )
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS score_rank")
    )


def model_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise error correlations; models with weakly correlated errors stack better."""
    return read_store(spark, data_dir).error_correlations()


def prediction_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the evaluation predictions to prices, and write CSV files for each model."""
    output = output or new_run_path(spark, "prediction_files")
    prices_df = materialize(read_store(spark, data_dir).prices())
    write_price_files(prices_df, output, "row_id")
    return prices_df


def winner_pseudo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's predicted prices and pseudo-labels for the evaluation rows."""
    labels_df = read_store(spark, data_dir).pseudo_labels()
    return labels_df.select("row_id", "model", "predicted_price", "pseudo_label")


def pseudo_label_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table, then atomically replace its pseudo-labels with the best model's."""
    output = output or new_run_path(spark, "pseudo_label_merge")
    store = read_store(spark, data_dir)
    table = KeyedTable(spark, output, ["row_id"])
    existing_df = (
        store.rows.withColumn("label", price_to_label(PRICE_COL))
        .where("row_kind IN ('train', 'pseudo') AND label IS NOT NULL")
        .selectExpr(
            "row_id",
            "row_kind = 'pseudo' AS is_pseudo",
            "fold",
            PLACE_COL,
            YEAR_COL,
            "label",
        )
    )
    _, labels_df = run_concurrently(
        spark, lambda: table.replace(existing_df), store.pseudo_labels
    )
    pseudo_rows_df = labels_df.selectExpr(
        "row_id",
        "true AS is_pseudo",
        f"{TRAIN_ONLY_FOLD} AS fold",
        PLACE_COL,
        YEAR_COL,
        "pseudo_label AS label",
    )
    return replace_pseudo_rows(table, pseudo_rows_df)


def stacking_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stackers' input table, with a column for each model in the store.

    The returned DataFrame has model columns for the six standard base models only.
    """
    output = output or new_run_path(spark, "stacking_inputs")
    store = read_store(spark, data_dir)
    column_by_model = column_names(
        store.models(), taken=[*store.rows.columns, *STACKED_COLUMNS]
    )
    wide_df = store.stacking_rows(column_by_model).select(
        *STACKED_COLUMNS, *column_by_model.values()
    )
    saved_df = write_table(wide_df, output, "stacking_inputs")
    aligned_df = BASE_INPUTS.arrange(saved_df, FeatureSet.of(*column_by_model.values()))
    return aligned_df.select(*STACKED_COLUMNS, *BASE_MODELS)


def _stacking_examples(store: PredictionStore) -> Examples:
    """Build examples with the base models' predictions as inputs, using the stored folds."""
    is_trainable = f"label IS NOT NULL AND fold BETWEEN 0 AND {N_FOLDS - 1}"
    df = store.stacking_rows(dict(zip(BASE_MODELS, BASE_MODELS))).selectExpr(
        *ROW_KEY,
        f"if({is_trainable}, fold, NULL) AS fold",
        f"if({is_trainable}, label, NULL) AS label",
        PLACE_COL,
        YEAR_COL,
        *LIGHT_COLS,
        *BASE_MODELS,
    )
    return Examples(materialize(nullify_non_finite(df)), BASE_INPUTS)


def _imputed_stacking_examples(spark: SparkSession, data_dir: str) -> Examples:
    examples = _stacking_examples(read_store(spark, data_dir))
    medians = exact_medians(examples.training_batches(), BASE_INPUTS)
    return examples.with_inputs(BASE_INPUTS.filled(medians.fill_values))


def stacked_ridge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Blend the base models with ridge regression, using the best of 50 alpha values."""
    output = output or new_run_path(spark, "stacked_ridge")
    examples = _imputed_stacking_examples(spark, data_dir)
    models = fit_and_save(presets.TUNED_RIDGE, examples, output)
    return models.predict(examples, STACKED_COLUMNS).withColumn(
        "alpha", F.lit(models.alpha)
    )


def stacked_ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ridge stacker's base model weights and intercept for each fold."""
    models = Ridge((WEIGHTS_ALPHA,)).fit(_imputed_stacking_examples(spark, data_dir))
    weight_rows = (
        (fold_model.fold, term, weight)
        for fold_model in models.lines
        for term, weight in zip(
            (*BASE_MODELS, "intercept"), (*fold_model.weights, fold_model.intercept)
        )
    )
    return create_small_df(spark, weight_rows, "fold int, term string, weight double")


def _fit_tree_stacker(
    examples: Examples, output: str | None, n_trees: int | None
) -> TreeModels:
    output_dir = output or new_run_path(examples.rows.sparkSession, "stacked_trees")
    booster = presets.STACKING_BOOSTER
    learner = (
        presets.with_early_stopping(booster)
        if n_trees is None
        else presets.with_tree_limit(booster, n_trees)
    )
    return fit_and_save(learner, examples, output_dir)


def stacked_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_trees: int | None = None,
) -> DataFrame:
    """Stack the base models with boosted trees on their out-of-fold predictions.

    Uses the full-size booster with early stopping, unless ``n_trees`` limits the number of trees.
    """
    examples = _stacking_examples(read_store(spark, data_dir))
    return _fit_tree_stacker(examples, output, n_trees).predict(
        examples, STACKED_COLUMNS
    )


def stacked_trees_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the early-stopping search of :func:`stacked_trees` and the resulting error per fold.

    ``watch_rmse`` lists the validation RMSE on the next fold for each tree count, starting at 0.
    """
    examples = _stacking_examples(read_store(spark, data_dir))
    models = _fit_tree_stacker(examples, output, n_trees=None)
    return models.search_report(models.predict(examples), N_FOLDS)


def stacked_trees_early_stopping(
    spark: SparkSession, data_dir: str, output: str | None = None, n_trees: int = 200
) -> DataFrame:
    """Like :func:`stacked_trees`, but each fold selects its tree count, up to ``n_trees``.

    The count is chosen by cross-validation within the fold's training places, and the model is
    then refitted on all of them. The ``n_trees`` column holds the count for the row's fold and is
    null for evaluation rows.
    """
    learner = replace(
        presets.STACKING_BOOSTER, n_trees=n_trees, rate=EARLY_STOPPING_LEARNING_RATE
    )
    examples = _stacking_examples(read_store(spark, data_dir))
    output_dir = output or new_run_path(spark, "stacked_trees")
    models = fit_and_save(
        presets.with_early_stopping(learner, EARLY_STOPPING), examples, output_dir
    )
    tree_counts = F.lit([models.tree_counts.get(fold, 0) for fold in range(N_FOLDS)])
    return models.predict(examples, STACKED_COLUMNS).withColumn(
        "n_trees", F.get(tree_counts, "fold")
    )


def stacked_trees_on_consensus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`stacked_trees`, but the trees fit the residuals of the median base prediction."""
    output = output or new_run_path(spark, "stacked_trees")
    examples = _stacking_examples(read_store(spark, data_dir))
    models = fit_and_save(presets.CONSENSUS_BOOSTER, examples, output)
    return models.predict(examples, STACKED_COLUMNS)


def stacked_trees_with_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_trees: int = QUICK_TREES,
) -> DataFrame:
    """Stack the base models with boosted trees that also use the median-imputed features."""
    df = _stacking_examples(read_store(spark, data_dir)).rows
    features = derive_features(df).arranged_as(STANDARD_FEATURES)
    examples = impute_medians(Examples(df, features.found, features.batches))
    combined_examples = examples.with_inputs(BASE_INPUTS + examples.inputs)
    return _fit_tree_stacker(combined_examples, output, n_trees).predict(
        combined_examples, STACKED_COLUMNS
    )
