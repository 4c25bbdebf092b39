"""Cross-validation jobs: fold assignment, sampling and baseline models on the raw readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions.scalars import prediction_to_price
from lumenfold.models.bands import BandMeansEstimator, LightBucketizer
from lumenfold.models.base import Examples, FoldModels, InferenceExamples
from lumenfold.models.estimator import PipelineLearner
from lumenfold.models.ridge import Ridge, log_spaced
from lumenfold.models.runner import cross_predict, fit_and_save
from lumenfold.operators.bootstrap import draw_bags
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.folds import expand_splits, modulo_fold, assign_shuffled_folds
from lumenfold.plans.examples import RAW_INPUTS, impute_medians, with_modulo_folds
from lumenfold.plans.pseudo_labels import Iteration, self_train
from lumenfold.plans.stack import ModelSpec, Stack
from lumenfold.runtime import new_run_path
from lumenfold.schema import TRAIN_ONLY_FOLD, PLACE_COL, ROW_KEY
from lumenfold.sources.reports import write_price_files
from lumenfold.sources.tables import read_train_eval, read_table, create_small_df

BASELINE_RIDGE = Ridge(alphas=(100.0,))
BASELINE_MODELS = (
    ModelSpec("by_mean", BASELINE_RIDGE, columns=["mean_light"], filled=True),
    ModelSpec("by_sum", BASELINE_RIDGE, columns=["sum_light"], filled=True),
    ModelSpec("by_all", BASELINE_RIDGE, filled=True),
)


def load_raw_training_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Load the training table with year and light as features and modulo folds on the place ID."""
    train_df = read_table(spark, data_dir, "light_train").withColumn(
        "is_train", F.lit(True)
    )
    return Examples(with_modulo_folds(train_df), RAW_INPUTS)


def fit_and_reload_baseline(
    spark: SparkSession, data_dir: str, model_dir: str
) -> FoldModels:
    """Fit the baseline ridge, save it with its fill values, and return the reloaded models."""
    fit_and_save(
        BASELINE_RIDGE,
        impute_medians(load_raw_training_examples(spark, data_dir)),
        model_dir,
    )
    return BASELINE_RIDGE.load(spark, model_dir)


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to five shuffled folds, grouped by place to prevent leakage."""
    return assign_shuffled_folds(read_table(spark, data_dir, "light_train"), PLACE_COL)


def fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's training and validation rows, using modulo folds on the place ID."""
    assigned_df = read_table(spark, data_dir, "light_train").withColumn(
        "own", modulo_fold(PLACE_COL)
    )
    return expand_splits(assigned_df, "own", "fold").select(
        "fold", "row_id", PLACE_COL, "role"
    )


def pseudo_fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand stored folds into splits; pseudo-labelled rows are training-only in every split."""
    assigned_df = read_table(spark, data_dir, "stored_rows").selectExpr(
        "row_id",
        "row_kind = 'pseudo' AS is_pseudo",
        f"CASE WHEN row_kind = 'pseudo' THEN {TRAIN_ONLY_FOLD}"
        " WHEN row_kind = 'train' AND fold >= 0 THEN fold END AS fold",
    )
    return expand_splits(assigned_df, "fold", "split_no").select(
        "split_no", "row_id", "is_pseudo", "role"
    )


def bootstrap_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample labelled rows with replacement: ten bags of two rows and ten of 20% of the rows."""
    labelled_df = load_raw_training_examples(spark, data_dir).labels.select(
        "row_id", "label"
    )
    return draw_bags(labelled_df, ["row_id"], {"count": 2, "fraction": 0.2}, n_bags=10)


def oof_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold ridge predictions for the labelled rows, with folds grouped by place."""
    examples = impute_medians(load_raw_training_examples(spark, data_dir))
    return cross_predict(BASELINE_RIDGE, examples).drop("is_train")


def batch_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict prices for the evaluation table with saved ridge fold models, and write CSV files."""
    output = output or new_run_path(spark, "batch_predict")
    models = fit_and_reload_baseline(spark, data_dir, f"{output}/model")
    eval_examples = InferenceExamples(read_table(spark, data_dir, "light_eval"))
    predictions_df = models.predict(eval_examples, ["row_id"])
    prices_df = predictions_df.withColumn(
        "predicted_price", prediction_to_price("prediction")
    )
    write_price_files(prices_df, output, "row_id")
    return prices_df


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fifty ridge penalties from 0.0001 to 10,000 by out-of-fold error and flag the best."""
    examples = impute_medians(load_raw_training_examples(spark, data_dir))
    models = Ridge(log_spaced(-4, 4)).fit(examples)
    return create_small_df(
        spark,
        (
            (trial, alpha, models.n_scored, score, trial == models.best_trial)
            for trial, (alpha, score) in enumerate(zip(models.alphas, models.scores))
        ),
        "trial int, alpha double, n_scored long, score double, is_best boolean",
    )


def custom_model_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate custom ``pyspark.ml`` stages that predict the mean label per light bucket."""
    readings_df = with_modulo_folds(read_train_eval(spark, data_dir))
    examples = Examples(readings_df, FeatureSet.of("mean_light"))
    learner = PipelineLearner([LightBucketizer(width=7), BandMeansEstimator()])
    return cross_predict(learner, examples).select(*ROW_KEY, "fold", "prediction")


def pseudo_label_iterations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run three self-training iterations, fitting and ranking three ridge models in each.

    The best model's pseudo-labels are added to the next iteration's training data. Returns the
    pseudo-label of every evaluation row for each iteration.
    """
    readings_df = with_modulo_folds(read_train_eval(spark, data_dir, as_delivered=True))
    stack = Stack(BASELINE_MODELS, Examples(readings_df, RAW_INPUTS))

    def select_pseudo_labels(iteration: Iteration) -> DataFrame:
        best_model = iteration.stack.winner
        return iteration.pseudo_labels.select(
            F.lit(iteration.number).alias("round_no"),
            "row_id",
            F.lit(best_model).alias("winner"),
            F.lit(iteration.stack.scores[best_model])
            .cast("double")
            .alias("winner_score"),
            "pseudo_label",
        )

    output = output or new_run_path(spark, "pseudo_labels")
    iterations = self_train(stack, output, iterations=3, price_key=None)
    return reduce(DataFrame.union, map(select_pseudo_labels, iterations))
