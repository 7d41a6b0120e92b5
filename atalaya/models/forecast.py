"""Recursive multi-step monthly forecasting with gradient-boosted trees on lagged totals."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
)

from atalaya.functions.dates import month_sequence, next_period, period_label
from atalaya.functions.measures import clamp, clamp_round
from atalaya.models.training import NotEnoughDataError, laid_out_for_training
from atalaya.operators.joins import attach_summary
from atalaya.operators.series import (
    FEATURES,
    LAGS,
    MIN_MONTHS,
    TEST_MONTHS,
    WARM_UP_MONTHS,
    add_first_month,
    build_forecast_features,
    time_ordered_window,
    take_last_periods,
    temporal_split,
    time_features,
)
from atalaya.runtime import checkpoint
from atalaya.sinks.editions import (
    commit_version,
    get_current_version_path,
    get_next_version_path,
)

HORIZON = 3
CHART_MONTHS = 36

_MONTHS_PER_TASK = 50_000
_STEPS_PER_CHECKPOINT = 6
# Trees split only at quantile bin edges, so many series of different magnitudes need more bins.
_BINS_FOR_ONE_SERIES = 32
_BINS_FOR_MANY_SERIES = 512

# Adds a ``prediction`` column to a DataFrame with the ``FEATURES`` columns.
Predictor = Callable[[DataFrame], DataFrame]


def split_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build monthly feature rows for each series and assign them to ``train`` or ``test``."""
    return temporal_split(build_forecast_features(series, keys), keys)


def _mean_lag() -> Column:
    return sum(col(f"lag_{lag}") for lag in LAGS) / len(LAGS)


def _relative_lags() -> dict[str, Column]:
    return {f"lag_{lag}": col(f"lag_{lag}") / col("scale") for lag in LAGS}


@dataclass(frozen=True)
class Forecaster:
    """A gradient-boosted tree model with per-series training metadata.

    ``anchors`` has one row per training series, with the start of the trend (``first_month``), the
    last training month (``trained_through``) and the normalization factor (``scale``).
    """

    model: PipelineModel
    anchors: DataFrame

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        keys: Sequence[str] = (),
        trees: int = 100,
        max_depth: int = 4,
        seed: int = 42,
        relative: bool = False,
    ) -> "Forecaster":
        """Fit a model of ``total`` on the ``split_features`` training rows with complete features.

        If ``relative``, each series is scaled by its mean monthly training total. This lets small
        and large locations share patterns while keeping the few largest distinguishable.
        """
        training = features.filter(col("split") == "train").dropna(
            subset=list(FEATURES)
        )
        num_rows = training.count()
        if not num_rows:
            raise NotEnoughDataError(
                f"No month is left to train on: a series needs at least {MIN_MONTHS} months, of "
                f"which {WARM_UP_MONTHS} feed the lags and {TEST_MONTHS} are held out"
            )
        scale = greatest(avg(F.abs("total")), lit(1.0)) if relative else lit(1.0)
        aggregations = F.max("month_start").alias("trained_through"), scale.alias(
            "scale"
        )
        anchors = checkpoint(training.groupBy(*keys, "first_month").agg(*aggregations))
        scaled = attach_summary(
            training, anchors.select(*keys, "scale"), keys
        ).withColumns(_relative_lags() | {"total": col("total") / col("scale")})
        # handleInvalid="skip" would add a filter, into which Spark would inline every earlier step
        # of a recursive forecast.
        assembler = VectorAssembler(
            inputCols=list(FEATURES), outputCol="_vector", handleInvalid="keep"
        )
        regressor = GBTRegressor(
            featuresCol="_vector",
            labelCol="total",
            maxIter=trees,
            maxDepth=max_depth,
            maxBins=(
                _BINS_FOR_MANY_SERIES if keys and not relative else _BINS_FOR_ONE_SERIES
            ),
            seed=seed,
        )
        id_cols = [*keys, "month_start"]
        vectors = assembler.transform(scaled).select(*id_cols, "_vector", "total")
        gbt_model = regressor.fit(
            laid_out_for_training(vectors, num_rows, id_cols, _MONTHS_PER_TASK)
        )
        return cls(PipelineModel([assembler, gbt_model]), anchors)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Forecaster":
        """Load the current version of the forecaster from ``model_dir``."""
        path = get_current_version_path(spark, model_dir)
        return cls(
            PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/anchors")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model, feature order and ``anchors`` as the new current version."""
        path = get_next_version_path(spark, model_dir)
        self.model.save(f"{path}/model")
        self.anchors.write.parquet(f"{path}/anchors")
        commit_version(spark, path, features=self.model.stages[0].getInputCols())

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a series."""
        return self.anchors.drop("first_month", "trained_through", "scale").columns

    def predict(self, features: DataFrame) -> DataFrame:
        """Add an unclamped ``prediction``. Series unseen in training are scaled by their mean lag."""
        inputs = features.withColumn("_given", struct(*features.columns))
        scale = coalesce("scale", clamp(_mean_lag(), 1.0))
        with_scale = attach_summary(
            inputs, self.anchors.select(*self.keys, "scale"), self.keys
        )
        scaled = with_scale.withColumn("scale", scale).withColumns(_relative_lags())
        prediction = (col("prediction") * col("scale")).alias("prediction")
        return self.model.transform(scaled).select("_given.*", prediction)

    def anchored(self, series: DataFrame) -> DataFrame:
        """Join the ``first_month`` from training, so truncated history does not shift the trend."""
        return attach_summary(
            series, self.anchors.select(*self.keys, "first_month"), self.keys
        )

    def backtest(self, series: DataFrame) -> DataFrame:
        """Make a one-step-ahead prediction for every monthly feature row, using observed values."""
        return self.predict(split_features(self.anchored(series), self.keys))


def predict_seasonal_naive(features: DataFrame) -> DataFrame:
    """Use the total from twelve months earlier as the prediction."""
    return features.withColumn("prediction", col("lag_12"))


def mean_of_lags(features: DataFrame) -> DataFrame:
    """Use the mean of the lagged totals as the prediction."""
    return features.withColumn("prediction", _mean_lag())


def _roll_forward(origins: DataFrame, predict: Predictor, horizon: int) -> DataFrame:
    """Predict each origin's ``_months`` in order, appending every prediction to its ``_history``.

    Each forecast origin is one row, so all origins advance together. Returns one row per origin and
    ``step``, with that step's ``month_start``, ``FEATURES`` and ``prediction``.
    """
    lags = {f"lag_{lag}": element_at("_history", -lag) for lag in LAGS}
    updated_history = array_append("_history", clamp(col("prediction")))
    state = origins
    for step in range(1, horizon + 1):
        # An origin with fewer months repeats its last one; those predictions are not returned.
        month = element_at("_months", least(lit(step), size("_months")))
        predictions = predict(state.withColumns(lags | time_features(month)))
        state = predictions.withColumn("_history", updated_history).select(
            *origins.columns
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
    steps = state.select("*", posexplode("_months").alias("_ahead", "month_start"))
    history_index = col("_ahead") + WARM_UP_MONTHS
    step_lags = {f"lag_{lag}": get("_history", history_index - lag) for lag in LAGS}
    output_cols = {
        "step": col("_ahead") + 1,
        "prediction": get("_history", history_index),
    }
    return steps.withColumns(step_lags | time_features("month_start") | output_cols)


def recursive_forecast(
    predict: Predictor,
    series: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = HORIZON,
    show: Sequence[str] = ("recent_total",),
) -> DataFrame:
    """Forecast the next ``horizon`` months for every series with at least a year of history.

    Each ``prediction`` is clamped at 0 and fed back unrounded; ``total`` is the rounded case count.
    ``show`` selects extra columns: any of a step's ``FEATURES``, or ``recent_total``, the sum over
    the last year of history.
    """
    trailing_window = time_ordered_window(keys).rowsBetween(1 - WARM_UP_MONTHS, 0)
    recent = take_last_periods(add_first_month(series, keys), WARM_UP_MONTHS, keys)
    origins = recent.select(
        *keys,
        "first_month",
        F.sum("total").over(trailing_window).alias("recent_total"),
        collect_list(col("total").cast("double"))
        .over(trailing_window)
        .alias("_history"),
        month_sequence(next_period("month_start"), lit(horizon)).alias("_months"),
    ).filter(size("_history") == WARM_UP_MONTHS)
    return _roll_forward(origins, predict, horizon).select(
        *keys,
        "step",
        period_label("month_start").alias("fecha"),
        *show,
        "prediction",
        clamp_round(col("prediction")).cast("long").alias("total"),
    )


def backtest_forecasts(
    predict: Predictor,
    series: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = HORIZON,
) -> DataFrame:
    """Run a rolling-origin backtest, with a recursive forecast starting at each test month.

    From its ``origin`` on, a forecast uses only its own predictions, never the ``actual`` totals.
    """
    history_window = time_ordered_window(keys).rowsBetween(-WARM_UP_MONTHS, -1)
    horizon_window = time_ordered_window(keys).rowsBetween(0, horizon - 1)
    origin_cols = {
        "origin": period_label("month_start"),
        "_history": collect_list(col("total").cast("double")).over(history_window),
        "_months": collect_list("month_start").over(horizon_window),
        "_actuals": collect_list("total").over(horizon_window),
    }
    origins = (
        take_last_periods(
            add_first_month(series, keys).withColumns(origin_cols), TEST_MONTHS, keys
        )
        .filter(size("_history") == WARM_UP_MONTHS)
        .select(*keys, "first_month", *origin_cols)
    )
    return _roll_forward(origins, predict, horizon).select(
        *keys,
        "origin",
        "step",
        period_label("month_start").alias("fecha"),
        element_at("_actuals", col("step")).alias("actual"),
        "prediction",
    )


def forecast_history(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the period label and total of every monthly feature row."""
    return features.select(*keys, period_label("month_start").alias("fecha"), "total")


def build_chart_rows(
    features: DataFrame,
    forecast: DataFrame,
    keys: Sequence[str] = (),
    history_months: int = CHART_MONTHS,
) -> DataFrame:
    """Union the most recent actuals with the forecast, tagging each row with its ``kind``."""

    def tag_rows(df: DataFrame, kind: str, value_col: str) -> DataFrame:
        return df.select(
            *keys, "fecha", lit(kind).alias("kind"), col("total").alias(value_col)
        )

    history = forecast_history(take_last_periods(features, history_months, keys), keys)
    return tag_rows(history, "history", "actual").unionByName(
        tag_rows(forecast, "forecast", "forecast"), allowMissingColumns=True
    )
