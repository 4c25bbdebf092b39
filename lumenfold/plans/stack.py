"""Two-level stacking: base models train on features, and stackers on the base predictions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.models import presets
from lumenfold.models.base import Examples, Learner, InferenceExamples, FeatureExpander
from lumenfold.models.runner import ModelRun, load_run, run_model
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.plans.examples import training_medians
from lumenfold.runtime import run_concurrently, materialize, memoize
from lumenfold.schema import ROW_KEY
from lumenfold.sources.reports import rank_models


@dataclass(frozen=True)
class ModelSpec:
    """A named learner and its input configuration.

    ``columns`` selects the feature columns to use; ``None`` means all. ``filled`` imputes missing
    values with training medians. A stacker also receives every base model's out-of-fold
    prediction.
    """

    name: str
    learner: Learner
    columns: Sequence[str] | None = None
    filled: bool = False
    is_stacker: bool = False

    def __post_init__(self):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"A model's name must be a lower-case identifier, not {self.name!r}."
            )


STANDARD_MODELS = (
    ModelSpec("boost_main", presets.MAIN_BOOSTER),
    ModelSpec("bagged_svr", presets.BAGGED_SVR, filled=True),
    ModelSpec("boost_second", presets.SECOND_BOOSTER),
    ModelSpec("boost_poisson", presets.POISSON_BOOSTER),
    ModelSpec("random_forest", presets.FOREST, filled=True),
    ModelSpec("tuned_ridge", presets.TUNED_RIDGE, filled=True),
    ModelSpec("stacked_trees", presets.STACKING_BOOSTER, columns=(), is_stacker=True),
    ModelSpec(
        "stacked_trees_with_features",
        presets.STACKING_BOOSTER,
        filled=True,
        is_stacker=True,
    ),
    ModelSpec(
        "stacked_ridge", presets.TUNED_RIDGE, columns=(), filled=True, is_stacker=True
    ),
)


def standard_models(
    simple: bool = False, n_trees: int | None = None, early_stopping: bool = False
) -> list[ModelSpec]:
    """Return six base models and three stackers, or only the main booster if ``simple`` is set.

    ``n_trees`` limits the number of trees. ``early_stopping`` lets each booster select its own.
    """

    def configure_learner(learner: Learner) -> Learner:
        learner = (
            learner if n_trees is None else presets.with_tree_limit(learner, n_trees)
        )
        return presets.with_early_stopping(learner) if early_stopping else learner

    specs = STANDARD_MODELS[:1] if simple else STANDARD_MODELS
    return [replace(spec, learner=configure_learner(spec.learner)) for spec in specs]


def _base_column(name: str) -> str:
    return f"{name}_prediction"


def _with_base_predictions(
    df: DataFrame, predictions: Mapping[str, DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Add a prediction column per base model, pivoted in one shuffle, and materialize the result."""
    prediction_cols = [_base_column(name) for name in predictions]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            p.selectExpr(*key_cols, f"prediction AS {c}")
            for c, p in zip(prediction_cols, predictions.values())
        ),
    )
    pivoted_df = union_df.groupBy(*key_cols).agg(
        *(F.expr(f"max({c}) AS {c}") for c in prediction_cols)
    )
    return materialize(df.join(pivoted_df, list(key_cols), "left"))


@dataclass(frozen=True)
class FittedStack:
    """The completed model runs of a stack, ordered by ``specs``."""

    specs: Sequence[ModelSpec]
    runs: Mapping[str, ModelRun]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        specs: Sequence[ModelSpec],
        folder: str,
        versions: Mapping[str, str],
    ) -> FittedStack:
        """Load the given ``versions`` of the runs that :meth:`Stack.fit` saved in ``folder``."""
        if missing := [spec.name for spec in specs if spec.name not in versions]:
            raise FileNotFoundError(f"{folder} holds no finished {', '.join(missing)}.")

        def load_model_run(spec: ModelSpec) -> ModelRun:
            model_dir = f"{folder}/models/{spec.name}"
            return load_run(spark, spec.learner, model_dir, versions[spec.name])

        return cls(specs, {spec.name: load_model_run(spec) for spec in specs})

    @property
    def scores(self) -> dict[str, float | None]:
        """Each model's out-of-fold root mean squared error."""
        return {spec.name: self.runs[spec.name].score for spec in self.specs}

    @property
    def winner(self) -> str:
        """The name of the model with the lowest error."""
        return rank_models(self.scores)[0]

    @property
    def predictions(self) -> DataFrame:
        """The union of all models' saved predictions, with a ``model`` name column."""
        prediction_dfs = (
            run.predictions.withColumn("model", F.lit(m))
            for m, run in self.runs.items()
        )
        return reduce(DataFrame.union, prediction_dfs)

    def predict(
        self,
        model: str,
        df: DataFrame,
        add_features: FeatureExpander,
        key_cols: Sequence[str],
        condition: str = "true",
    ) -> DataFrame:
        """Return ``df`` with the mean ``prediction`` of a model's saved fold models.

        ``key_cols`` uniquely identify a row. For a stacker, all base models predict first. A base
        model reads the features only once, so they are not materialized for it. Only rows matching
        ``condition`` are returned, and ``add_features`` may drop the others.
        """
        base_names = [spec.name for spec in self.specs if not spec.is_stacker]
        if model in base_names:
            examples = InferenceExamples(df, add_features, key_cols, stored=False)
        else:
            examples = InferenceExamples(df, add_features, key_cols)
            predictions = {
                name: self.runs[name].models.predict(examples, key_cols)
                for name in base_names
            }
            filtered_df = examples.rows.where(condition)
            examples = examples.with_rows(
                _with_base_predictions(filtered_df, predictions, key_cols)
            )
        return self.runs[model].models.predict(examples, df.columns).where(condition)


class Stack:
    """Fits a list of models on one set of features, optionally with different labels per fit.

    Models in the same level are fitted concurrently unless ``sequential`` is set. ``finished``
    holds each model's latest completed run, even if another model failed to fit.
    """

    def __init__(
        self, specs: Sequence[ModelSpec], examples: Examples, sequential: bool = False
    ):
        if len({spec.name for spec in specs}) < len(specs):
            raise ValueError("Models need distinct names.")
        if all(spec.is_stacker for spec in specs):
            raise ValueError("At least one model must be a base model.")
        self.specs = list(specs)
        self.examples = examples
        self.finished: dict[str, ModelRun] = {}
        self._one_at_a_time = sequential
        self._medians = memoize(lambda: training_medians(examples))

    def _features_of(self, spec: ModelSpec) -> FeatureSet:
        features = self.examples.inputs
        if spec.columns is not None:
            features = features.only(spec.columns)
        if spec.filled and features.columns:
            features = features.filled(self._medians().fill_values)
        return features

    def _fit_level(
        self, specs: Sequence[ModelSpec], examples: Examples, folder: str, force: bool
    ) -> dict[str, ModelRun]:
        """Fit each model on the shared inputs of ``examples`` followed by its own features."""

        def fit_model(spec: ModelSpec) -> ModelRun:
            shared_inputs = examples.inputs
            if spec.filled and shared_inputs.columns:
                shared_inputs = shared_inputs.filled(
                    training_medians(examples).fill_values
                )
            model_examples = examples.with_inputs(
                shared_inputs + self._features_of(spec)
            )
            run = run_model(
                spec.learner, model_examples, f"{folder}/models/{spec.name}", force
            )
            self.finished[spec.name] = run
            return run

        # Keep the caches open so that identical inputs are binned only once per level.
        with examples.lasting_cache, examples.cache:
            if self._one_at_a_time:
                return {spec.name: fit_model(spec) for spec in specs}
            runs = run_concurrently(
                examples.rows.sparkSession, *(partial(fit_model, s) for s in specs)
            )
        return {spec.name: run for spec, run in zip(specs, runs)}

    def fit(
        self, folder: str, force: bool = False, relabelled: Examples | None = None
    ) -> FittedStack:
        """Fit the models with no completed run in ``folder``, or all models if ``force`` is set.

        ``relabelled`` holds the stack's examples with different labels or folds. Stackers train on
        the base models' out-of-fold predictions, using the same folds.
        """
        examples = relabelled or self.examples
        base_specs = [spec for spec in self.specs if not spec.is_stacker]
        runs = self._fit_level(
            base_specs, examples.with_inputs(FeatureSet()), folder, force
        )
        if stacker_specs := [spec for spec in self.specs if spec.is_stacker]:
            predictions = {name: run.predictions for name, run in runs.items()}
            stacker_examples = examples.with_rows(
                _with_base_predictions(examples.rows, predictions, ROW_KEY)
            )
            stacker_examples = stacker_examples.with_inputs(
                FeatureSet.of(*map(_base_column, predictions))
            )
            runs |= self._fit_level(stacker_specs, stacker_examples, folder, force)
        return FittedStack(self.specs, runs)
