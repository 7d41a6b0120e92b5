"""Monthly time series and forecasting features.

Operators process one series per key, or a single national series if ``keys`` is empty. Windows run
over monthly totals, so each window partition is bounded by the number of months, regardless of how
many reports a location has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    posexplode,
    row_number,
    sqrt,
    try_divide,
    when,
    year,
)

from atalaya.functions.dates import (
    encode_cyclic_month,
    month_sequence,
    month_start,
    calendar_months_between,
    next_period,
    period_index,
)
from atalaya.functions.measures import reports, rolled_up, total
from atalaya.operators.joins import attach_summary
from atalaya.operators.tallies import Tallies
from atalaya.runtime import checkpoint, spread

# Forecast features are lagged totals, seasonality and trend. The last two years are the test set.
LAGS = (1, 2, 3, 6, 12)
FEATURES = (*(f"lag_{lag}" for lag in LAGS), "mes_sin", "mes_cos", "t")
WARM_UP_MONTHS = max(LAGS)
TEST_MONTHS = 24
MIN_MONTHS = WARM_UP_MONTHS + TEST_MONTHS + 1


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month_start")


def _full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window ordered like the others, so Spark sorts each series only once."""
    return time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _length(keys: Sequence[str]) -> Column:
    return count("*").over(_full_series_window(keys))


def _count_following_rows(keys: Sequence[str]) -> Column:
    return _length(keys) - row_number().over(time_ordered_window(keys))


def monthly_series(
    incidents: DataFrame | Tallies, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate reports and cases by key and ``month_start``, omitting months with no reports."""
    month = month_start("fecha_hecho").alias("month_start")
    if isinstance(incidents, Tallies):
        daily_totals = incidents.holding(*keys, "fecha_hecho")
        return daily_totals.groupBy(*keys, month).agg(*rolled_up("reports", "total"))
    return incidents.groupBy(*keys, month).agg(reports(), total())


def gap_free_series(incidents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-fill ``monthly_series`` from each key's first month to the latest month in the data.

    Reports with a null key are excluded from the series but still count towards the latest month.
    """
    observed = checkpoint(monthly_series(incidents, keys))
    end_exclusive = observed.agg(next_period(F.max("month_start"))).scalar()
    month = col("month_start")
    span_end = coalesce(lead(month).over(time_ordered_window(keys)), col("_end"))
    spans = (
        spread(observed.dropna(subset=[*keys, "month_start"]), *keys)
        .withColumn("_end", end_exclusive)
        .withColumn("_span", calendar_months_between(month, span_end))
    )
    months = posexplode(month_sequence(month, col("_span"))).alias(
        "_added", "month_start"
    )
    measures = [
        when(col("_added") == 0, col(name)).otherwise(0).alias(name)
        for name in ("reports", "total")
    ]
    return spans.select(*keys, "reports", "total", months).select(
        *keys, "month_start", *measures
    )


def filter_by_min_length(
    series: DataFrame, keys: Sequence[str] = (), min_months: int = MIN_MONTHS
) -> DataFrame:
    """Keep only the series with at least ``min_months`` months."""
    with_length = series.withColumn("_length", _length(keys))
    return with_length.filter(col("_length") >= min_months).drop("_length")


def take_last_periods(
    series: DataFrame, num_months: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the last ``num_months`` rows of each series."""
    numbered = series.withColumn("_later", _count_following_rows(keys))
    return numbered.filter(col("_later") < num_months).drop("_later")


def drop_warm_up(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Drop the first year of rows from each series, as they lack the history for all lags."""
    numbered = series.withColumn("_place", row_number().over(time_ordered_window(keys)))
    return numbered.filter(col("_place") > WARM_UP_MONTHS).drop("_place")


def add_lags(
    series: DataFrame, keys: Sequence[str] = (), lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add ``lag_<n>``, the total n rows earlier. Lags are row-based, so gaps shift them."""
    window = time_ordered_window(keys)
    lag_cols = {
        f"lag_{lag}": F.lag("total", lag).over(window).cast("double") for lag in lags
    }
    return series.withColumns(lag_cols)


def add_first_month(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``first_month``, the origin of the trend feature, keeping existing non-null values."""
    first_month = F.min("month_start").over(_full_series_window(keys))
    existing_cols = ["first_month"] if "first_month" in series.columns else []
    return series.withColumn("first_month", coalesce(*existing_cols, first_month))


def time_features(month: Column | str) -> dict[str, Column]:
    """Build the seasonality features and the trend ``t``.

    The trend jumps at year boundaries, which is fine because tree models only need its ordering.
    """
    return encode_cyclic_month(month) | {
        "t": (period_index(month) - period_index("first_month")) / 100
    }


def build_forecast_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``FEATURES`` and drop the warm-up months. No feature leaks current or future totals."""
    lagged = drop_warm_up(add_lags(add_first_month(series, keys), keys), keys)
    return lagged.withColumns(time_features("month_start"))


def temporal_split(
    features: DataFrame, keys: Sequence[str] = (), test_months: int = TEST_MONTHS
) -> DataFrame:
    """Add ``split``: ``test`` for the last ``test_months`` rows per series, otherwise ``train``."""
    split = when(_count_following_rows(keys) < test_months, "test").otherwise("train")
    return features.withColumn("split", split)


def to_feature_table(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Project to the feature table schema: keys, features, target, period and optional split."""
    rounded = features.withColumns(
        {name: F.round(name, 9) for name in ("mes_sin", "mes_cos")}
    )
    return rounded.select(
        *keys,
        *FEATURES,
        col("total").cast("double"),
        period_index("month_start").alias("t_idx"),
        year("month_start").alias("anio"),
        F.month("month_start").alias("mes"),
        *(["split"] if "split" in features.columns else []),
    )


def detect_surges(
    series: DataFrame,
    keys: Sequence[str],
    min_score: float,
    period_months: int = 12,
    baseline_periods: int = 3,
) -> DataFrame:
    """Find series whose total over the last ``period_months`` months is unusually high.

    The baseline is the preceding ``baseline_periods`` periods of the same length. The latest month
    is excluded because it is usually incomplete. The expected total assumes each series keeps its
    share of all cases, so a nationwide increase flags nothing. ``score`` is the excess in Poisson
    standard deviations, with the variance floored at 1 to avoid division by zero.
    """
    months_ago, cases = col("_age"), col("total")
    lookback_months = period_months * (baseline_periods + 1)
    totals = checkpoint(
        filter_by_min_length(series, keys, lookback_months + 1)
        .withColumn("_age", _count_following_rows(keys))
        .filter(months_ago.between(1, lookback_months))
        .groupBy(*keys)
        .agg(
            F.sum(when(months_ago <= period_months, cases)).alias("recent_total"),
            F.sum(when(months_ago > period_months, cases)).alias("earlier_total"),
        )
    )
    recent = col("recent_total")
    baseline = col("earlier_total")
    overall_growth = totals.agg(
        try_divide(F.sum(recent), F.sum(baseline)).alias("growth")
    )
    expected = baseline * col("growth")
    score = (recent - expected) / sqrt(greatest(expected, lit(1)))
    return (
        attach_summary(totals, overall_growth)
        .select(*keys, recent, expected.alias("expected_total"), score.alias("score"))
        .filter(col("score") >= min_score)
    )
