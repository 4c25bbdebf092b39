"""A small pair of ``pyspark.ml`` stages that predict the mean label per brightness band.

They serve as a baseline model and as a template for custom stages.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.sources.tables import create_small_df


class LightBucketizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``band``: ``mean_light`` binned into buckets of ``width``, or null if not finite."""

    width = Param(Params._dummy(), "width", "the range of mean light in one band")

    def __init__(self, width: float = 7):
        super().__init__()
        self._set(width=width)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_expr = f"{sql.finite_or_null('mean_light')} / {sql.double_literal(self.getOrDefault(self.width))}"
        return dataset.withColumn("band", F.expr(f"floor({scaled_expr})"))


class BandMeansModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the mean label of a row's band, falling back to the global mean for unseen bands."""

    means = Param(Params._dummy(), "means", "pairs of band and mean label")
    overall = Param(Params._dummy(), "overall", "the mean of all labels")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        band_means = self.getOrDefault(self.means)
        means_df = create_small_df(
            dataset.sparkSession, band_means, "_band long, _mean double"
        )
        prediction_expr = (
            f"coalesce(_mean, {sql.double_literal(self.getOrDefault(self.overall))})"
        )
        joined_df = dataset.join(
            F.broadcast(means_df), F.expr("band <=> _band"), "left"
        )
        return joined_df.withColumn("prediction", F.expr(prediction_expr)).drop(
            "_band", "_mean"
        )


class BandMeansEstimator(Estimator):
    """Computes the mean ``label`` of each ``band``, treating null as its own band.

    The means are stored as model params and broadcast, so fitting raises an error if there are
    more than ``max_bands`` bands.
    """

    def __init__(self, max_bands: int = 100_000):
        super().__init__()
        self.max_bands = max_bands

    def _fit(self, dataset: DataFrame) -> BandMeansModel:
        stats_df = dataset.groupBy("band").agg(
            F.expr("count(*) AS n"), F.expr("sum(label) AS total")
        )
        band_stats = stats_df.orderBy("band").take(self.max_bands + 1)
        if len(band_stats) > self.max_bands:
            raise ValueError(f"There are over {self.max_bands} bands; make them wider.")
        return BandMeansModel()._set(
            means=[[row.band, row.total / row.n] for row in band_stats],
            overall=sum(row.total for row in band_stats)
            / sum(row.n for row in band_stats),
        )
