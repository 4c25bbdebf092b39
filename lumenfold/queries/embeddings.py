"""Jobs that pivot and embed each place's full history of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenfold.functions.scalars import with_area, nullify_non_finite
from lumenfold.operators.embedding import (
    ALL_MEASURES,
    Embedding,
    fit_embedding,
    fit_randomized_embedding,
)
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.pivot import Pivot
from lumenfold.operators.skew import KeySlices
from lumenfold.plans.features import (
    COMPONENTS,
    PIVOT_MEASURES,
    STANDARD_PIVOT,
    STANDARD_TRAJECTORIES,
    embed_places,
    pivot_histories,
)
from lumenfold.runtime import run_concurrently, new_run_path
from lumenfold.schema import FILE_ORDER, PLACE_COL, ROW_KEY, YEAR_COL
from lumenfold.sources.tables import read_train_eval, read_table, write_table

RANDOMIZED_SEED = 2021


def year_pivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each place's history as one wide row, with a column per measure and observed year.

    The returned DataFrame packs each measure's values into an array over the standard years.
    """
    output = output or new_run_path(spark, "year_pivot")
    readings = with_area(read_train_eval(spark, data_dir))
    pivot = Pivot.discover(readings, PLACE_COL, YEAR_COL, PIVOT_MEASURES)
    wide_df = pivot.features.unpack(pivot.apply(readings), [PLACE_COL])
    saved_df = write_table(wide_df, output, "histories")
    standard_features = STANDARD_PIVOT.features
    packed_df = standard_features.arrange(
        saved_df, FeatureSet.of(*pivot.features.names)
    )
    return packed_df.select(PLACE_COL, *standard_features.columns)


def standardize_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place-by-year matrix as z-scores in long format, treating missing values as 0."""
    pivot, wide_df = pivot_histories(read_train_eval(spark, data_dir))
    return pivot.standardize(wide_df)


def pca_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a PCA of the histories, and return loadings and explained variance ratios."""
    output = output or new_run_path(spark, "pca_components")
    pivot, wide_df = pivot_histories(read_train_eval(spark, data_dir))
    embedding = fit_embedding(wide_df, pivot, COMPONENTS)
    embedding.save(spark, output)
    return embedding.loadings(spark)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's PCA scores, for all measures combined and for each one separately."""
    pivot, wide_df = pivot_histories(read_train_eval(spark, data_dir))
    return fit_embedding(wide_df, pivot, COMPONENTS).scores(wide_df)


def approx_pca(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a randomized PCA per measure and return its scores; suits very wide matrices."""
    output = output or new_run_path(spark, "approx_pca")
    pivot, wide_df = pivot_histories(read_train_eval(spark, data_dir))
    n_components = {measure: COMPONENTS[measure] for measure in PIVOT_MEASURES}
    embedding = fit_randomized_embedding(wide_df, pivot, n_components, RANDOMIZED_SEED)
    embedding.save(spark, output)
    return embedding.scores(wide_df)


def trajectory_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row to its place's pivoted history and the 112 PCA scores of that history."""
    readings = read_train_eval(spark, data_dir)
    slices, (embedding, places_df) = run_concurrently(
        spark,
        lambda: KeySlices.plan(readings, PLACE_COL, FILE_ORDER),
        lambda: embed_places(readings),
    )
    places_df = STANDARD_TRAJECTORIES.arrange(
        places_df, embedding.pivot.features + embedding.features
    )
    joined_df = STANDARD_TRAJECTORIES.pad(
        slices.attach(readings, places_df.hint("merge"))
    )
    return joined_df.select(*ROW_KEY, PLACE_COL, *STANDARD_TRAJECTORIES.columns)


def embed_new_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an embedding on the training data, then apply it to the evaluation places."""
    output = output or new_run_path(spark, "embed_new_places")
    pivot, train_wide_df = pivot_histories(
        nullify_non_finite(read_table(spark, data_dir, "light_train"))
    )
    fit_embedding(train_wide_df, pivot, {ALL_MEASURES: COMPONENTS[ALL_MEASURES]}).save(
        spark, output
    )

    embedding = Embedding.load(spark, output)
    eval_df = with_area(nullify_non_finite(read_table(spark, data_dir, "light_eval")))
    return embedding.scores(embedding.pivot.apply(eval_df)).drop("block")
