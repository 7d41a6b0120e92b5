"""Jobs that train the boosted-tree forecaster, evaluate it on the last two years, and forecast."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atalaya.functions.dates import period_label
from atalaya.models.forecast import (
    HORIZON,
    Forecaster,
    build_chart_rows,
    forecast_history,
    recursive_forecast,
    backtest_forecasts,
    split_features,
)
from atalaya.models.forecast_scores import (
    METRICS,
    compute_band_confusion_matrix,
    compute_forecast_errors,
    held_out,
    round_forecast_errors,
)
from atalaya.operators.series import (
    LAGS,
    to_feature_table,
    gap_free_series,
    filter_by_min_length,
    monthly_series,
)
from atalaya.operators.tallies import Tallies
from atalaya.plans.inputs import DEPARTMENT_KEYS, MUNICIPALITY_KEYS, read_file_incidents
from atalaya.runtime import checkpoint, map_concurrently, resolve_output_folder
from atalaya.sinks.results import write_results
from atalaya.sinks.tables import write_table

_CUT_ERROR = 0.01


class _ForecastTrainer:
    """Build national or per-key time series and their features, and lazily fit a forecaster."""

    def __init__(
        self,
        incidents: DataFrame | Tallies,
        keys: Sequence[str] = (),
        relative: bool = False,
    ):
        if keys:
            self.series = filter_by_min_length(gap_free_series(incidents, keys), keys)
        else:
            self.series = checkpoint(monthly_series(incidents))
        self.keys = keys
        self.relative = relative
        self.features = checkpoint(split_features(self.series, keys))

    @cached_property
    def forecaster(self) -> Forecaster:
        return Forecaster.fit(self.features, self.keys, relative=self.relative)

    def predictions(self) -> DataFrame:
        labels = {"fecha": period_label("month_start"), "actual": col("total")}
        return self.forecaster.predict(self.features).withColumns(labels)

    def forecast(self, horizon: int) -> DataFrame:
        return recursive_forecast(
            self.forecaster.predict, self.series, self.keys, horizon
        )


def monthly_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: int = HORIZON,
    *,
    tallies: Tallies | None = None,
) -> DataFrame:
    """Run the national forecast end to end: build features, train, evaluate and forecast.

    Writes ``features`` and publishes the metrics, history, forecast and band confusion matrix as
    JSON. Returns the training and test months, forecast months and metrics, labeled by ``kind``.
    """
    folder = resolve_output_folder(spark, output)
    trainer = _ForecastTrainer(tallies or read_file_incidents(spark, data_dir))
    tasks = (
        lambda: checkpoint(trainer.predictions()),
        lambda: write_table(
            to_feature_table(trainer.features.drop("split")), folder, "features"
        ),
    )
    predictions, _ = map_concurrently(spark, lambda task: task(), tasks)
    results = {
        "metrics": round_forecast_errors(
            compute_forecast_errors(held_out(predictions))
        ),
        "history": forecast_history(trainer.features),
        "forecast": trainer.forecast(horizon).select("fecha", "total"),
        "band_matrix": compute_band_confusion_matrix(predictions, error=_CUT_ERROR),
    }
    published = write_results(spark, results, f"{folder}/forecast_report")
    history = predictions.selectExpr(
        "split AS kind", "fecha AS item", "actual", "prediction AS estimate"
    )
    forecast = published["forecast"].selectExpr(
        "'forecast'", "fecha", "NULL", "double(total)"
    )
    metrics = published["metrics"].unpivot([], list(METRICS), "item", "estimate")
    return history.union(forecast).union(
        metrics.selectExpr("'metric'", "item", "NULL", "estimate")
    )


def history_and_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Return the chart data: three years of monthly actuals followed by the forecast."""
    trainer = _ForecastTrainer(read_file_incidents(spark, data_dir))
    return build_chart_rows(trainer.features, trainer.forecast(horizon))


def forecast_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national forecaster's volume band confusion matrix on the test months."""
    predictions = _ForecastTrainer(read_file_incidents(spark, data_dir)).predictions()
    return compute_band_confusion_matrix(predictions, error=_CUT_ERROR)


def forecast_horizon_backtest(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Backtest the national forecast from each test month to measure error by horizon."""
    trainer = _ForecastTrainer(read_file_incidents(spark, data_dir))
    return backtest_forecasts(
        trainer.forecaster.predict, trainer.series, horizon=horizon
    )


def saved_forecaster_reuse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the national ``forecaster``, then compare fitted and reloaded predictions."""
    model_path = f"{resolve_output_folder(spark, output)}/forecaster"
    trainer = _ForecastTrainer(read_file_incidents(spark, data_dir))
    trainer.forecaster.save(spark, model_path)
    loaded_predictions = Forecaster.load(spark, model_path).backtest(trainer.series)
    comparison = trainer.predictions().join(
        loaded_predictions.selectExpr("month_start", "prediction AS loaded_prediction"),
        "month_start",
    )
    return comparison.selectExpr(
        "fecha",
        "split",
        "actual",
        "prediction AS fitted_prediction",
        "loaded_prediction",
    )


def train_forecaster(
    spark: SparkSession, data_dir: str, output: str, horizon: int = HORIZON
) -> DataFrame:
    """Train the national ``forecaster``, save it under ``output``, and return its forecast."""
    folder = resolve_output_folder(spark, output)
    _ForecastTrainer(read_file_incidents(spark, data_dir)).forecaster.save(
        spark, f"{folder}/forecaster"
    )
    return forecast_from_saved(spark, data_dir, folder, horizon)


def forecast_from_saved(
    spark: SparkSession, data_dir: str, output: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast beyond the current reports with the saved ``forecaster``, without retraining.

    Each step includes its lag and trend features and the model's last training month.
    """
    forecaster = Forecaster.load(
        spark, f"{resolve_output_folder(spark, output)}/forecaster"
    )
    series = forecaster.anchored(monthly_series(read_file_incidents(spark, data_dir)))
    feature_cols = [*(f"lag_{lag}" for lag in LAGS), "t"]
    trained_through = forecaster.anchors.select(
        period_label("trained_through")
    ).scalar()
    return recursive_forecast(
        forecaster.predict, series, horizon=horizon, show=feature_cols
    ).select(
        "step",
        "fecha",
        trained_through.alias("trained_through"),
        *feature_cols,
        "prediction",
        "total",
    )


def department_forecast_backtest(
    spark: SparkSession, data_dir: str, relative: bool = False
) -> DataFrame:
    """Backtest one-step-ahead department forecasts against a seasonal naive (lag 12) baseline.

    If ``relative`` is set, each department's series is scaled by its monthly mean for training.
    """
    predictions = _ForecastTrainer(
        read_file_incidents(spark, data_dir), DEPARTMENT_KEYS, relative
    ).predictions()
    baseline = col("lag_12").cast("long").alias("baseline")
    return predictions.select(
        *DEPARTMENT_KEYS, "fecha", "split", "actual", baseline, "prediction"
    )


def municipality_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: int = HORIZON,
    relative: bool = False,
) -> DataFrame:
    """Write ``municipality_forecasts`` for the next ``horizon`` months to identify case hotspots.

    If ``relative`` is set, each municipality's series is scaled by its monthly mean for training.
    """
    forecast = _ForecastTrainer(
        read_file_incidents(spark, data_dir), MUNICIPALITY_KEYS, relative
    ).forecast(horizon)
    return write_table(
        forecast, resolve_output_folder(spark, output), "municipality_forecasts"
    )
