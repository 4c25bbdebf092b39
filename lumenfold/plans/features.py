"""The ten feature families of the night-light panel.

Features are about 50 times larger than the readings, so they are never shuffled or stored as
intermediate results. Only their compact sources are materialized: one row per place, one row per
year, and the slices of skewed places. :meth:`Features.add_to` shuffles the narrow readings once
and adds the feature columns after the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.functions.scalars import with_area
from lumenfold.operators.aggregates import (
    Aggregate,
    compute_group_statistics,
    count_equal,
    trend_aggregate,
)
from lumenfold.operators.batches import Batches
from lumenfold.operators.embedding import (
    ALL_MEASURES,
    Embedding,
    fit_embedding,
    score_features,
)
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.history import (
    HistoryFeatures,
    diff_feature_set,
    lag_feature_set,
    prior_mean_feature_set,
)
from lumenfold.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from lumenfold.operators.pivot import Pivot
from lumenfold.operators.shared_values import forward_fill, join_batch_lookup
from lumenfold.operators.skew import SLICE, KeySlices
from lumenfold.operators.steps import (
    FeatureStep,
    apply_steps,
    apply_steps_checked,
    require_row_count,
)
from lumenfold.runtime import (
    CheckpointManager,
    run_concurrently,
    materialize,
    cleanup_shuffle_files,
)
from lumenfold.schema import (
    FILE_ORDER,
    LIGHT_COLS,
    MEASURE_COLS,
    PLACE_COL,
    SENSOR_SATURATION_VALUE,
    YEAR_COL,
)
from lumenfold.sources.tables import write_table

# Statistics computed for each measure, per place and per year.
STATISTICS = (
    "min",
    "max",
    "median",
    "mean",
    "std",
    "var",
    "range",
    "iqr",
    "q25",
    "q50",
    "q75",
)

# Measures in the place-by-year matrix, and the number of PCA components per column block.
PIVOT_MEASURES = ("area", "mean_light", "sum_light")
COMPONENTS = {ALL_MEASURES: 64, "area": 16, "mean_light": 16, "sum_light": 16}

# Years that have columns in fixed-schema tables.
STANDARD_YEARS = list(range(2001, 2023))
STANDARD_PIVOT = Pivot(
    PLACE_COL, YEAR_COL, dict.fromkeys(PIVOT_MEASURES, STANDARD_YEARS)
)

ROW_COUNT = Aggregate("rows", lambda values: values.aggregate(lambda _: "count(*)"))
TREND = trend_aggregate("corr_year", YEAR_COL)
SATURATION = count_equal("saturated", SENSOR_SATURATION_VALUE)
TREND_FEATURES = FeatureSet.of(*(f"{measure}_{TREND.name}" for measure in MEASURE_COLS))
SATURATION_FEATURES = FeatureSet.of("saturated_count")

_FIRST, _WANTED = "_first_of_slice", "_wanted"

Materializer = Callable[[DataFrame], DataFrame]


def statistics_feature_set(group: str) -> FeatureSet:
    """Return the feature set of ``{measure}_by_{group}`` arrays, each with all 11 statistics."""
    return FeatureSet(
        {
            f"{m}_by_{group}": [f"{m}_{name}_by_{group}" for name in STATISTICS]
            for m in MEASURE_COLS
        }
    )


def _packed(group: str) -> list[str]:
    """Build SQL to pack :func:`compute_statistics` columns into :func:`statistics_feature_set`."""
    return [
        f"array({', '.join(f'{m}_{name}' for name in STATISTICS)}) AS {m}_by_{group}"
        for m in MEASURE_COLS
    ]


def build_feature_set(trajectory_features: FeatureSet) -> FeatureSet:
    """Return all features in order, given the data-dependent pivot and PCA features."""
    return (
        FeatureSet.of(*LIGHT_COLS, YEAR_COL, "area")
        + statistics_feature_set("place")
        + statistics_feature_set("year")
        + diff_feature_set(LIGHT_COLS)
        + lag_feature_set(LIGHT_COLS)
        + trajectory_features
        + TREND_FEATURES
        + SATURATION_FEATURES
        + prior_mean_feature_set(LIGHT_COLS)
    )


STANDARD_TRAJECTORIES = STANDARD_PIVOT.features + score_features(COMPONENTS)
STANDARD_FEATURES = build_feature_set(STANDARD_TRAJECTORIES)
PLACE_SUMMARY = statistics_feature_set("place") + TREND_FEATURES + SATURATION_FEATURES


def compute_statistics(readings: DataFrame, slices: KeySlices) -> DataFrame:
    """Return one row per key of ``slices``, with a ``{measure}_{statistic}`` column per pair."""
    return compute_group_statistics(
        with_area(readings), slices, dict.fromkeys(MEASURE_COLS, STATISTICS)
    )


def summarize_places(readings: DataFrame, slices: KeySlices) -> DataFrame:
    """Compute ``n_rows`` and the ``PLACE_SUMMARY`` features per place in a single aggregation."""
    aggregates = {measure: [*STATISTICS, TREND] for measure in MEASURE_COLS}
    aggregates["mean_light"] += [SATURATION, ROW_COUNT]
    return compute_group_statistics(with_area(readings), slices, aggregates).selectExpr(
        PLACE_COL,
        "mean_light_rows AS n_rows",
        *_packed("place"),
        *TREND_FEATURES.columns,
        "mean_light_saturated AS saturated_count",
    )


def pivot_histories(
    readings: DataFrame,
    pivot: Pivot | None = None,
    materializer: Materializer = materialize,
) -> tuple[Pivot, DataFrame]:
    """Materialize the place-by-year matrix, inferring its columns unless ``pivot`` is given."""
    measures_df = with_area(readings)
    pivot = pivot or Pivot.discover(measures_df, PLACE_COL, YEAR_COL, PIVOT_MEASURES)
    return pivot, materializer(pivot.apply(measures_df))


def embed_places(
    readings: DataFrame,
    embedding: Embedding | None = None,
    materializer: Materializer = materialize,
) -> tuple[Embedding, DataFrame]:
    """Compute each place's pivoted history and PCA scores, fitting an embedding unless given."""
    pivot, wide_df = pivot_histories(
        readings, embedding.pivot if embedding else None, materializer
    )
    embedding = embedding or fit_embedding(wide_df, pivot, COMPONENTS)
    return embedding, embedding.project(wide_df, wide_df.columns)


@dataclass(frozen=True)
class FeatureState:
    """Feature state fitted across places. It must be reused to compute features for new data."""

    year_statistics: DataFrame
    embedding: Embedding

    def save(self, path: str) -> None:
        """Write the year statistics, the matrix columns, their scaling and the components."""
        write_table(self.year_statistics.coalesce(1), path, "year_statistics")
        self.embedding.save(self.year_statistics.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureState:
        """Load the state written by :meth:`save`."""
        year_stats_df = _prepare_year_lookup(
            spark.read.parquet(f"{path}/year_statistics")
        )
        return cls(year_stats_df, Embedding.load(spark, path))


def _prepare_year_lookup(year_stats_df: DataFrame) -> DataFrame:
    broadcast_df = broadcast_if_small(year_stats_df)
    return materialize(year_stats_df) if broadcast_df is None else broadcast_df


def _preserves_window_order(df: DataFrame) -> bool:
    """Check that no sort or shuffle after the history window could separate a place's rows."""
    plan_after_window, _, _ = (
        df._jdf.queryExecution().executedPlan().toString().partition("- Window ")
    )
    return "- Sort " not in plan_after_window and "- Exchange " not in plan_after_window


@dataclass(frozen=True)
class Features:
    """The feature names, transformation steps and fitted state for a set of readings.

    Only the features listed in ``varying`` can differ between rows of the same place.
    """

    found: FeatureSet
    steps: tuple[FeatureStep, ...]
    state: FeatureState
    readings: DataFrame
    places: KeySlices
    scratch: CheckpointManager
    varying: frozenset[str]

    def close(self) -> None:
        """Release the per-place tables. The state stays usable, but features cannot be added."""
        self.scratch.close()
        cleanup_shuffle_files(self.readings.sparkSession, self.places.n_rows or 0)

    def require_all_rows(self, n_output_rows: int) -> None:
        """Raise if the output and input row counts differ, naming the feature family at fault."""
        if n_output_rows != self.places.n_rows:
            apply_steps_checked(self.readings, self.steps)
            require_row_count("all families", n_output_rows, self.places.n_rows)

    def add_to(self, readings: DataFrame) -> DataFrame:
        """Add features to the original readings, which may have extra columns such as labels."""
        return apply_steps(readings, self.steps).drop(_FIRST)

    def batches(self, readings: DataFrame, condition: str = "true") -> Batches:
        """Return the rows of :meth:`add_to` that match ``condition`` as batches for NumPy.

        Most features are constant per place or per year. Place-level arrays are sent to Python
        only with the place's first row, and year-level arrays as a small lookup table. Each batch
        stores these values once and shares them across its rows.
        """
        wide_df = apply_steps(readings, self.steps)
        column_layout = self.found.columns.items()
        output_df = wide_df.drop(_FIRST)
        place_cols = [
            c
            for c, packed in column_layout
            if packed and self.varying.isdisjoint(packed)
        ]
        year_features = statistics_feature_set("year")
        year_features = FeatureSet(
            dict(
                item for item in year_features.columns.items() if item in column_layout
            )
        )
        year_stats_df = year_features.pad(self.state.year_statistics).select(
            YEAR_COL, *year_features.columns
        )
        year_table = year_stats_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if year_table.num_rows > MAX_BROADCAST_ROWS or not _preserves_window_order(
            wide_df
        ):
            return Batches.of(output_df.where(condition), output_df.columns)
        null_row = {
            column: [None] * len(packed)
            for column, packed in year_features.columns.items()
        }
        nullable_schema = pa.schema(
            field.with_nullable(True) for field in year_table.schema
        )
        year_lookup = pa.RecordBatch.from_pylist(
            [*year_table.to_pylist(), null_row], nullable_schema
        )
        output_cols = output_df.columns

        def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in forward_fill(batches, PLACE_COL, _FIRST, place_cols):
                filtered = (
                    batch.filter(batch[_WANTED])
                    if batch[_WANTED].false_count
                    else batch
                )
                if filtered.num_rows:
                    yield join_batch_lookup(filtered, YEAR_COL, year_lookup).select(
                        output_cols
                    )

        # Use empty arrays: Spark's Arrow writer takes quadratic time on consecutive nulls.
        first_row_only = {
            c: F.expr(f"if({_FIRST}, {sql.quote_identifier(c)}, array())")
            for c in place_cols
        }
        encoded_df = (
            wide_df.withColumn(_WANTED, F.expr(f"({condition}) IS TRUE"))
            .where(f"{_FIRST} OR {_WANTED}")
            .withColumns(first_row_only)
            .drop(*year_features.columns)
        )
        return Batches(encoded_df, output_df.schema, decode)

    def arranged_as(self, target: FeatureSet) -> Features:
        """Align the features to the ``target`` layout, filling missing features with null."""
        step = FeatureStep("arrangement", lambda df: target.arrange(df, self.found))
        return replace(self, found=target, steps=(*self.steps, step))


def derive_features(
    readings: DataFrame,
    place_slices: KeySlices | None = None,
    state: FeatureState | None = None,
    own_steps: Sequence[FeatureStep] = (),
) -> Features:
    """Prepare all ten feature families for ``readings``; raise if one would change the row count.

    ``place_slices`` defines how each place's rows are ordered and sliced; the default is file
    order. If a saved ``state`` is given, year statistics and PCA components are not refitted.
    Numeric columns added by ``own_steps`` become additional features.
    """
    custom_df = apply_steps_checked(readings, own_steps) if own_steps else readings
    custom_features = FeatureSet.of(
        *(name for name in custom_df.columns if name not in readings.columns)
    )
    place_slices = place_slices or KeySlices.plan(readings, PLACE_COL, FILE_ORDER)
    checkpoints = CheckpointManager()

    def prepare_year_statistics() -> DataFrame:
        if state:
            # All other lookups are aggregated here, so only this one could have duplicate keys.
            counts_df = state.year_statistics.selectExpr(
                f"count({YEAR_COL})", f"count(DISTINCT {YEAR_COL})"
            )
            require_row_count("year statistics", *counts_df.first())
            return state.year_statistics
        year_slices = KeySlices.plan(
            readings, YEAR_COL, place_slices.order, n_rows=place_slices.n_rows
        )
        return _prepare_year_lookup(
            compute_statistics(readings, year_slices).selectExpr(
                YEAR_COL, *_packed("year")
            )
        )

    def prepare_trajectories() -> tuple[Embedding, DataFrame]:
        with closing(CheckpointManager()) as pivot_checkpoints:
            saved_embedding = state.embedding if state else None
            embedding, embedded_df = embed_places(
                readings, saved_embedding, pivot_checkpoints.materialize
            )
            return embedding, checkpoints.materialize(embedded_df)

    history, summary_df, year_stats_df, (embedding, embedded_df) = run_concurrently(
        readings.sparkSession,
        lambda: replace(
            HistoryFeatures.prepare(readings, place_slices, LIGHT_COLS),
            first_row=_FIRST,
        ),
        lambda: checkpoints.materialize(
            summarize_places(readings, place_slices).drop("n_rows")
        ),
        prepare_year_statistics,
        prepare_trajectories,
    )
    cleanup_shuffle_files(readings.sparkSession, place_slices.n_rows or 0)
    trajectory_features = embedding.pivot.features + embedding.features

    def join_places(df: DataFrame, place_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: the window has already sorted the rows, and Spark
        # underestimates array sizes, so it might otherwise broadcast the per-place table.
        return df.join(
            place_slices.replicate(place_df).hint("merge"), place_slices.columns, "left"
        )

    def add_place_summary(df: DataFrame) -> DataFrame:
        return PLACE_SUMMARY.pad(join_places(df, summary_df)).fillna(
            {"saturated_count": 0}
        )

    def add_trajectories(df: DataFrame) -> DataFrame:
        return trajectory_features.pad(join_places(df, embedded_df)).drop(SLICE)

    def add_year_statistics(df: DataFrame) -> DataFrame:
        return statistics_feature_set("year").pad(
            df.join(year_stats_df, YEAR_COL, "left")
        )

    steps = (
        *own_steps,
        FeatureStep("area", with_area),
        FeatureStep("lags, differences and running means", history.add_to),
        FeatureStep(
            "place statistics, trends and saturation counts", add_place_summary
        ),
        FeatureStep("trajectory embedding", add_trajectories),
        FeatureStep("year statistics", add_year_statistics),
    )
    feature_set, state = build_feature_set(
        trajectory_features
    ) + custom_features, FeatureState(year_stats_df, embedding)
    varying = frozenset(feature_set.names).difference(
        (PLACE_SUMMARY + trajectory_features).names
    )
    return Features(
        feature_set, steps, state, readings, place_slices, checkpoints, varying
    )
