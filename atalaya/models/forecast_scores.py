"""Forecast evaluation metrics. Inputs are monthly rows with an actual total and a ``prediction``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, greatest, lit, sqrt

from atalaya.functions.measures import BANDS, band, clamp
from atalaya.operators.grouping import cut_columns, dense_crosstab, quantile_cuts
from atalaya.operators.joins import attach_summary
from atalaya.runtime import checkpoint

METRICS = ("rmse", "mae", "mape", "accuracy")


def held_out(predictions: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return predictions.filter(col("split") == "test")


def _accuracy() -> Column:
    return clamp(100 - col("mape"))


def compute_forecast_errors(
    predictions: DataFrame, keys: Sequence[str] = (), actual: str = "total"
) -> DataFrame:
    """Compute the ``METRICS`` for each group of predictions.

    The MAPE denominator is floored at 1 so the error stays finite for months with a zero total.
    ``accuracy`` is 100 minus MAPE, clamped at 0.
    """
    abs_error = F.abs(col(actual) - col("prediction"))
    metrics = predictions.groupBy(*keys).agg(
        sqrt(avg(abs_error * abs_error)).alias("rmse"),
        avg(abs_error).alias("mae"),
        avg(100 * abs_error / greatest(actual, lit(1))).alias("mape"),
    )
    return metrics.withColumn("accuracy", F.round(_accuracy(), 6))


def round_forecast_errors(metrics: DataFrame) -> DataFrame:
    """Round ``compute_forecast_errors`` output for publishing; accuracy uses the rounded MAPE."""
    decimals = {"rmse": 1, "mae": 1, "mape": 2}
    rounded = metrics.withColumns(
        {name: bround(name, scale) for name, scale in decimals.items()}
    )
    return rounded.withColumn("accuracy", bround(_accuracy(), 2))


def compute_band_confusion_matrix(
    predictions: DataFrame, keys: Sequence[str] = (), error: float = 0.0
) -> DataFrame:
    """Count test months by actual and predicted band: nine rows per series, with its cut points.

    The cut points are quantiles over both splits; see ``quantile_cuts`` for ``error``.
    """
    monthly_rows = checkpoint(predictions.select(*keys, "split", "total", "prediction"))
    cuts = quantile_cuts(monthly_rows, "total", keys, error=error).drop("n")
    band_cols = {
        "actual_band": band(col("total"), cut_columns()),
        "predicted_band": band(col("prediction"), cut_columns()),
    }
    binned = attach_summary(held_out(monthly_rows), cuts, keys).withColumns(band_cols)
    axes = dict.fromkeys(band_cols, BANDS)
    matrix = dense_crosstab(binned, axes, [count("*").alias("months")], keys)
    return attach_summary(matrix, cuts, keys)
