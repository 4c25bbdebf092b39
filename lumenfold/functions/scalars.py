"""Row-level expressions for missing values, smoothed ratios and the log-transformed label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.functions import sql

# Added to the mean light so that a place with no light gets an area of 0 instead of null.
AREA_SMOOTHING = 0.001


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {
            name: F.expr(sql.finite_or_null(sql.quote_identifier(name)))
            for name in float_columns
        }
    )


def smoothed_ratio(numerator: str, denominator: str, smoothing: float) -> Column:
    """Return ``numerator / (denominator + smoothing)``, or null if the result is not finite."""
    return F.expr(
        sql.finite_or_null(
            f"try_divide({numerator}, {denominator} + {sql.double_literal(smoothing)})"
        )
    )


def with_area(readings: DataFrame) -> DataFrame:
    """Add an ``area`` column: the pixel count estimated from total and mean light."""
    return readings.withColumn(
        "area", smoothed_ratio("sum_light", "mean_light", AREA_SMOOTHING)
    )


def price_to_label(price: str) -> Column:
    """Return the training label ``ln(1 + price)``, or null if it is not finite."""
    return F.expr(f"log1p({sql.finite_or_null(price)})")


def invalid_price_reason(price: str) -> Column:
    """Return ``missing`` or ``too_low`` for a price that has no label, or null if it is valid."""
    return F.expr(
        f"CASE WHEN {sql.finite_or_null(price)} IS NULL THEN 'missing'"
        f" WHEN {price} <= -1 THEN 'too_low' END"
    )


def clip_prediction(prediction: str) -> Column:
    """Clip a negative predicted label to 0, the label for a price of 0. Nulls are preserved."""
    return F.expr(f"if({prediction} < 0, 0D, {prediction})")


def prediction_to_price(prediction: str) -> Column:
    """Convert a predicted label to a non-negative price. Nulls are preserved."""
    return F.expm1(clip_prediction(prediction))
