"""Monthly time series jobs that need no training: features, volume bands and baselines."""

from pyspark.sql import DataFrame, SparkSession

from atalaya.functions.dates import period_index, period_label
from atalaya.models import forecast
from atalaya.models.forecast_scores import (
    compute_band_confusion_matrix,
    compute_forecast_errors,
    held_out,
)
from atalaya.operators import series
from atalaya.operators.grouping import add_bands, unpivot_cuts, quantile_cuts
from atalaya.plans.inputs import DEPARTMENT_KEYS, MUNICIPALITY_KEYS, read_file_incidents
from atalaya.runtime import resolve_output_folder
from atalaya.sinks.tables import write_table


def municipality_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each municipality's monthly series up to the latest month, filling gaps with 0."""
    monthly_df = series.gap_free_series(
        read_file_incidents(spark, data_dir), MUNICIPALITY_KEYS
    )
    month_index = period_index("month_start").alias("t_idx")
    return monthly_df.select(
        *MUNICIPALITY_KEYS, "month_start", month_index, "reports", "total"
    )


def forecast_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the national monthly ``features`` table used to train the forecast model."""
    features_df = series.build_forecast_features(
        series.monthly_series(read_file_incidents(spark, data_dir))
    )
    return write_table(
        series.to_feature_table(features_df),
        resolve_output_folder(spark, output),
        "features",
    )


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national monthly totals used for forecasting, excluding the 12-month warm-up."""
    monthly_df = series.monthly_series(read_file_incidents(spark, data_dir))
    return forecast.forecast_history(series.drop_warm_up(monthly_df))


def municipality_forecast_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ``municipality_features`` table, partitioned by train/test split."""
    monthly_df = series.gap_free_series(
        read_file_incidents(spark, data_dir), MUNICIPALITY_KEYS
    )
    features_df = series.to_feature_table(
        forecast.split_features(monthly_df, MUNICIPALITY_KEYS), MUNICIPALITY_KEYS
    )
    return write_table(
        features_df,
        resolve_output_folder(spark, output),
        "municipality_features",
        ["split"],
    )


def department_level_bands(
    spark: SparkSession, data_dir: str, months: int = 36
) -> DataFrame:
    """Label each department's latest months low, medium or high by its historical quantiles."""
    history_df = series.gap_free_series(
        read_file_incidents(spark, data_dir), DEPARTMENT_KEYS
    )
    banded_df = add_bands(
        series.drop_warm_up(history_df, DEPARTMENT_KEYS), DEPARTMENT_KEYS
    )
    return series.take_last_periods(banded_df, months, DEPARTMENT_KEYS).select(
        *DEPARTMENT_KEYS,
        period_label("month_start").alias("fecha"),
        "total",
        "q33",
        "q66",
        "band"
    )


def emerging_hotspots(
    spark: SparkSession, data_dir: str, min_score: float = 2.0
) -> DataFrame:
    """Find municipalities whose case growth in the last year far exceeded national growth."""
    monthly_df = series.gap_free_series(
        read_file_incidents(spark, data_dir), MUNICIPALITY_KEYS
    )
    return series.detect_surges(monthly_df, MUNICIPALITY_KEYS, min_score)


def approx_monthly_cuts(
    spark: SparkSession, data_dir: str, error: float = 0.01
) -> DataFrame:
    """Estimate the two quantiles that split national monthly totals into low, medium and high."""
    monthly_df = series.drop_warm_up(
        series.monthly_series(read_file_incidents(spark, data_dir))
    )
    return unpivot_cuts(quantile_cuts(monthly_df, error=error))


def approx_municipality_cuts(
    spark: SparkSession, data_dir: str, error: float = 0.01
) -> DataFrame:
    """Estimate the two quantile cut points of municipal monthly totals for each department."""
    monthly_df = series.monthly_series(
        read_file_incidents(spark, data_dir), DEPARTMENT_KEYS + MUNICIPALITY_KEYS
    )
    return unpivot_cuts(
        quantile_cuts(monthly_df, keys=DEPARTMENT_KEYS, error=error), DEPARTMENT_KEYS
    )


def _seasonal_naive_forecast(incidents: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    monthly_df = series.filter_by_min_length(
        series.gap_free_series(incidents, keys), keys
    )
    return forecast.predict_seasonal_naive(forecast.split_features(monthly_df, keys))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal naive forecast errors per municipality, as a baseline for trained models."""
    predictions_df = _seasonal_naive_forecast(
        read_file_incidents(spark, data_dir), MUNICIPALITY_KEYS
    )
    return compute_forecast_errors(held_out(predictions_df), MUNICIPALITY_KEYS)


def baseline_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the band confusion matrix of the seasonal naive forecast for each department."""
    predictions_df = _seasonal_naive_forecast(
        read_file_incidents(spark, data_dir), DEPARTMENT_KEYS
    )
    return compute_band_confusion_matrix(predictions_df, DEPARTMENT_KEYS).drop(
        "q33", "q66"
    )


def baseline_recursive_forecast(
    spark: SparkSession, data_dir: str, horizon: int = forecast.HORIZON
) -> DataFrame:
    """Recursively forecast each municipality's monthly total as the mean of its lagged totals."""
    monthly_df = series.gap_free_series(
        read_file_incidents(spark, data_dir), MUNICIPALITY_KEYS
    )
    forecast_df = forecast.recursive_forecast(
        forecast.mean_of_lags, monthly_df, MUNICIPALITY_KEYS, horizon
    )
    return forecast_df.drop("recent_total")


def baseline_horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recursive baseline from every test month and compute errors per step.

    Shows how quickly each department's errors grow with the horizon without a trained model.
    """
    filled_df = series.gap_free_series(
        read_file_incidents(spark, data_dir), DEPARTMENT_KEYS
    )
    monthly_df = series.filter_by_min_length(filled_df, DEPARTMENT_KEYS)
    backtest_df = forecast.backtest_forecasts(
        forecast.mean_of_lags, monthly_df, DEPARTMENT_KEYS
    )
    return compute_forecast_errors(
        backtest_df, [*DEPARTMENT_KEYS, "step"], actual="actual"
    )
