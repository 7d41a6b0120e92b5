"""Test forecasts against a month-by-month reference with an independently fitted model."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from atalaya.models import forecast
from atalaya.models.forecast_scores import (
    compute_forecast_errors,
    held_out,
    round_forecast_errors,
)
from atalaya.operators import series
from atalaya.operators.cleaning import clean_incidents
from atalaya.plans import forecasting
from atalaya.plans.reports_sql import MONTHLY_TREND
from atalaya.plans.series import baseline_horizon_errors, municipality_forecast_features
from atalaya.plans.series_sql import MUNICIPALITY_MONTHLY_SERIES
from atalaya.sinks.results import read_results
from atalaya.sinks.tables import read_table
from tests.compare import assert_approx_percentile, collect_sorted_rows, run_sql
from tests.made_up import make_df, make_incident, write_inputs


class ReferenceForecast:
    """List-based reference implementation of the national forecast. Months are yyyy-MM strings."""

    def __init__(self, spark, data_dir):
        trend = run_sql(data_dir, MONTHLY_TREND)
        self.months = trend["fecha"].to_pylist()
        self.totals = trend["total"].to_pylist()
        indices = range(12, len(self.months))
        vectors = [self.vector(self.totals[:i], self.months[i]) for i in indices]
        train_rows = list(zip(vectors, map(float, self.totals[12:-24])))
        train_df = spark.createDataFrame(train_rows, ["features", "label"]).coalesce(1)
        self.model = GBTRegressor(maxIter=100, maxDepth=4, seed=42).fit(train_df)
        self.predictions = [self.model.predict(vector) for vector in vectors]

    def vector(self, history, month):
        angle = 2 * math.pi * int(month[5:]) / 12
        trend = (
            int(month.replace("-", "")) - int(self.months[0].replace("-", ""))
        ) / 100
        lags = [history[-lag] for lag in (1, 2, 3, 6, 12)]
        return Vectors.dense([*lags, math.sin(angle), math.cos(angle), trend])

    def ahead(self, history, months):
        history = list(history)
        for month in months:
            history.append(max(0.0, self.model.predict(self.vector(history, month))))
        return history[-len(months) :]

    def forecast(self):
        months = [str(np.datetime64(self.months[-1]) + step) for step in (1, 2, 3)]
        return list(zip(months, map(round, self.ahead(self.totals, months))))


@pytest.fixture(scope="module")
def by_hand(spark, awkward_dir):
    return ReferenceForecast(spark, awkward_dir)


def _make_monthly_totals(spark, totals):
    rows = [
        (date(2000 + n // 12, n % 12 + 1, 1), total) for n, total in enumerate(totals)
    ]
    return spark.createDataFrame(rows, "month_start date, total long")


def test_national_forecast_matches_reference(spark, awkward_dir, by_hand, tmp_path):
    result = forecasting.monthly_forecast_run(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    by_kind = dict(list(result.sort_values("item").groupby("kind")))
    train, test = by_kind["train"], by_kind["test"]
    assert [*train["item"], *test["item"]] == by_hand.months[12:] and len(test) == 24
    assert [*train.actual, *test.actual] == by_hand.totals[12:]
    assert [*train.estimate, *test.estimate] == pytest.approx(by_hand.predictions)
    assert (
        np.sqrt(((train.actual - train.estimate) ** 2).mean()) <= train.actual.std() / 2
    )
    assert (
        list(zip(by_kind["forecast"]["item"], by_kind["forecast"].estimate))
        == by_hand.forecast()
    )
    errors = (test.actual - test.estimate).abs()
    mape = round((100 * errors / test.actual.clip(lower=1)).mean(), 2)
    rmse = round(np.sqrt((errors**2).mean()), 1)
    expected_metrics = [max(0, 100 - mape), round(errors.mean(), 1), mape, rmse]
    assert list(by_kind["metric"].estimate) == pytest.approx(expected_metrics)
    published = read_results(spark, f"{tmp_path}/forecast_report")
    expected_counts = {
        "metrics": 1,
        "history": len(train) + 24,
        "forecast": 3,
        "band_matrix": 9,
    }
    assert {name: df.count() for name, df in published.items()} == expected_counts
    assert len(read_table(spark, str(tmp_path), "features").columns) == 12


def test_chart_has_three_years_of_history_then_forecast(spark, awkward_dir, by_hand):
    history = [
        (m, "history", total, None) for m, total in zip(by_hand.months, by_hand.totals)
    ]
    forecast_rows = [
        (month, "forecast", None, total) for month, total in by_hand.forecast()
    ]
    assert (
        collect_sorted_rows(forecasting.history_and_forecast(spark, awkward_dir))
        == history[-36:] + forecast_rows
    )


def test_band_confusion_matrix_matches_reference(spark, awkward_dir, by_hand):
    cells = forecasting.forecast_band_confusion(spark, awkward_dir).collect()
    [(q33, q66)] = {(cell.q33, cell.q66) for cell in cells}
    assert_approx_percentile(q33, 33, by_hand.totals[12:])
    assert_approx_percentile(q66, 66, by_hand.totals[12:])

    def to_band(value):
        return "Bajo" if value <= q33 else "Medio" if value <= q66 else "Alto"

    pairs = list(
        zip(map(to_band, by_hand.totals[-24:]), map(to_band, by_hand.predictions[-24:]))
    )
    assert len({cell[:2] for cell in cells}) == len(cells) == 9
    assert all(cell.months == pairs.count(cell[:2]) for cell in cells)


def test_horizon_backtest_uses_only_data_before_origin(spark, awkward_dir, by_hand):
    months = by_hand.months
    totals = by_hand.totals
    expected = []
    for origin in range(len(months) - 24, len(months)):
        for step, value in enumerate(
            by_hand.ahead(totals[:origin], months[origin : origin + 3])
        ):
            target = months[origin + step], totals[origin + step]
            expected.append((months[origin], step + 1, *target, pytest.approx(value)))
    assert (
        collect_sorted_rows(forecasting.forecast_horizon_backtest(spark, awkward_dir))
        == expected
    )


def test_saved_forecaster_predicts_without_retraining(
    spark, awkward_dir, by_hand, tmp_path, monkeypatch
):
    rows = collect_sorted_rows(
        forecasting.saved_forecaster_reuse(spark, awkward_dir, str(tmp_path))
    )
    assert all(fitted == loaded for *_, fitted, loaded in rows)
    assert [row[-1] for row in rows] == pytest.approx(by_hand.predictions)
    monkeypatch.delattr(forecast.Forecaster, "fit")
    forecast_df = forecasting.forecast_from_saved(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(forecast_df, "fecha", "total") == by_hand.forecast()
    first_step = forecast_df.filter("step = 1").first()
    assert (first_step.lag_1, first_step.lag_12) == (
        by_hand.totals[-1],
        by_hand.totals[-12],
    )
    assert first_step.trained_through == by_hand.months[-25]
    with pytest.raises(FileNotFoundError, match="nowhere/forecaster"):
        forecasting.forecast_from_saved(spark, awkward_dir, f"{tmp_path}/nowhere")


def test_trend_is_anchored_to_first_month_seen_at_fit_time(spark):
    full_df = _make_monthly_totals(spark, range(60))
    forecaster = forecast.Forecaster.fit(forecast.split_features(full_df), trees=2)
    trimmed_df = full_df.filter(col("month_start") >= "2002-01-01")
    expected = collect_sorted_rows(
        forecaster.backtest(full_df), "month_start", "t", "prediction"
    )[-24:]
    assert (
        collect_sorted_rows(
            forecaster.backtest(trimmed_df), "month_start", "t", "prediction"
        )
        == expected
    )


def test_fit_is_independent_of_test_split_and_row_order(spark):
    totals = [n * n % 31 for n in range(60)]
    features_df = forecast.split_features(_make_monthly_totals(spark, totals))
    altered_df = forecast.split_features(
        _make_monthly_totals(spark, totals[:36] + [999] * 24)
    ).repartition(5)
    first, second = (
        forecast.Forecaster.fit(df, trees=3) for df in (features_df, altered_df)
    )
    assert collect_sorted_rows(first.predict(features_df)) == collect_sorted_rows(
        second.predict(features_df)
    )


def _validate_and_get_test_months(backtest_df):
    """Validate a backtest's splits, baselines and training fit, then return its test rows."""
    backtest_pdf = backtest_df.toPandas()
    for _, group in backtest_pdf.sort_values("fecha").groupby("departamento"):
        assert list(group.split) == ["train"] * (len(group) - 24) + ["test"] * 24
        assert list(group.baseline[12:]) == list(group.actual[:-12])
    train, test = (
        backtest_pdf[backtest_pdf.split == split] for split in ("train", "test")
    )
    assert ((train.actual - train.prediction) ** 2).mean() < train.actual.var(ddof=0)
    return test


def test_department_forecast_beats_overall_mean(spark, medium_dir):
    test = _validate_and_get_test_months(
        forecasting.department_forecast_backtest(spark, medium_dir)
    )
    assert ((test.actual - test.prediction) ** 2).mean() < test.actual.var(ddof=0)


def test_relative_department_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    backtest_df = forecasting.department_forecast_backtest(
        spark, medium_dir, relative=True
    )
    test = _validate_and_get_test_months(backtest_df)
    assert (test.actual - test.prediction).abs().mean() < (
        test.actual - test.baseline
    ).abs().mean()


def test_municipality_forecasts_correlate_with_recent_volume(spark, small_dir):
    history = (
        run_sql(small_dir, MUNICIPALITY_MONTHLY_SERIES).to_pandas().sort_values("t_idx")
    )
    recent_totals = {
        code: group.total[-12:].sum()
        for code, group in history.groupby("cod_muni")
        if len(group) >= 37
    }
    result = forecasting.municipality_forecast(spark, small_dir).toPandas()
    assert (
        len(result) == 3 * len(recent_totals)
        and dict(zip(result.cod_muni, result.recent_total)) == recent_totals
    )
    assert (result.prediction >= 0).all() and (
        result.total == result.prediction.round()
    ).all()
    assert result.prediction.corr(result.recent_total) > 0.5


@pytest.mark.parametrize("relative", [False, True])
def test_global_model_distinguishes_high_volume_series(spark, relative):
    levels = [900, 300, 100, *(n % 40 for n in range(200))]
    series_df = _make_monthly_totals(spark, [0] * 48).select(
        "month_start", posexplode(lit(levels))
    )
    features_df = forecast.split_features(
        series_df.toDF("month_start", "place", "total"), ["place"]
    )
    forecaster = forecast.Forecaster.fit(
        features_df, ["place"], trees=5, relative=relative
    )
    assert forecaster.anchors.agg(F.max("scale")).first()[0] == (900 if relative else 1)
    predictions_df = forecaster.predict(features_df)
    largest_df = predictions_df.filter("place < 3").groupBy("place").avg("prediction")
    assert [mean for _, mean in collect_sorted_rows(largest_df)] == pytest.approx(
        levels[:3], rel=0.05
    )


def test_unseen_series_is_predicted_at_its_own_scale(spark):
    seen_df, unseen_df = (
        _make_monthly_totals(spark, [n] * 48).withColumn("place", lit(n))
        for n in (7, 500)
    )
    features_df = forecast.split_features(seen_df, ["place"])
    forecaster = forecast.Forecaster.fit(features_df, ["place"], trees=2, relative=True)
    assert set(collect_sorted_rows(forecaster.backtest(unseen_df), "prediction")) == {
        (500,)
    }


def test_recursive_forecast_over_long_horizon(spark):
    history = [5, -90, 3, 8, 0, 7, -60, 2, 9, 4, 6, 1, 12]
    forecast_df = forecast.recursive_forecast(
        forecast.mean_of_lags, _make_monthly_totals(spark, history), horizon=14
    )
    for _ in range(14):
        history.append(max(0, sum(history[-lag] for lag in (1, 2, 3, 6, 12)) / 5))
    assert [
        value for _, value in collect_sorted_rows(forecast_df, "step", "prediction")
    ] == pytest.approx(history[-14:])
    assert collect_sorted_rows(forecast_df, "fecha")[-1] == ("2002-03",)


def _write_monthly_incidents(directory, counts) -> str:
    days = [f"{2000 + n // 12}-{n % 12 + 1:02d}-01" for n in range(len(counts))]
    rows = [make_incident(day, cantidad=count) for day, count in zip(days, counts)]
    return write_inputs(directory, incidents=rows)


def test_final_month_spike_causes_one_error_per_horizon_step(spark, tmp_path):
    errors_df = baseline_horizon_errors(
        spark, _write_monthly_incidents(tmp_path, [10] * 39 + [40])
    )
    actual = collect_sorted_rows(errors_df, "step", "mae", "rmse", "mape")
    expected = [
        (step, 30 / n, 30 / n**0.5, 75 / n) for step, n in ((1, 24), (2, 23), (3, 22))
    ]
    assert actual == list(map(pytest.approx, expected))


def test_features_are_partitioned_by_split(spark, tmp_path):
    data_dir = _write_monthly_incidents(tmp_path, range(40))
    municipality_forecast_features(spark, data_dir, data_dir)
    [version_dir] = tmp_path.glob("municipality_features/v*")
    for split, totals in (("train", range(12, 16)), ("test", range(16, 40))):
        assert collect_sorted_rows(
            spark.read.parquet(f"{version_dir}/split={split}"), "total"
        ) == list(zip(totals))


def test_missing_month_shifts_lags_unless_gap_filled(spark):
    incidents = [make_incident(f"2020-0{n}-15", cantidad=10 * n) for n in (1, 2, 4)]
    clean_df = clean_incidents(make_df(spark, "incidents", incidents))
    for build_series, expected_lag in (
        (series.monthly_series, 20),
        (series.gap_free_series, 0),
    ):
        assert (
            collect_sorted_rows(
                series.add_lags(build_series(clean_df)), "month_start", "lag_1"
            )[-1][1]
            == expected_lag
        )


def test_surges_are_detected_relative_to_national_growth(spark):
    growth_factors = {"steady": 2, "also steady": 2, "surging": 4}
    place_dfs = [
        _make_monthly_totals(spark, [10] * 36 + [10 * factor] * 12 + [999]).withColumn(
            "place", lit(name)
        )
        for name, factor in growth_factors.items()
    ]
    surges_df = series.detect_surges(
        place_dfs[0].union(place_dfs[1]).union(place_dfs[2]), ["place"], 2
    )
    assert collect_sorted_rows(surges_df) == [
        ("surging", 480, 320, pytest.approx(160 / math.sqrt(320)))
    ]


def test_mape_denominator_is_at_least_one(spark):
    rows = [("test", 0, 2.0), ("test", 10, 5.0), ("train", 1, 99.0)]
    predictions_df = spark.createDataFrame(
        rows, "split string, total long, prediction double"
    )
    errors_df = compute_forecast_errors(held_out(predictions_df))
    assert collect_sorted_rows(round_forecast_errors(errors_df)) == [
        (3.8, 3.5, 125.0, 0.0)
    ]
