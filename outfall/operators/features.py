"""Calendar, lag and usage share features for the daily cost table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from outfall.functions.amounts import (
    as_double,
    exact_sum,
    is_finite,
    safe_divide,
    total,
)
from outfall.operators.billing import COST_COLUMN, COST_KEYS, USAGE_COLUMN
from outfall.operators.cost_reports import dated
from outfall.operators.joins import lookup_join

_SERIES_KEYS = ("service_code", "region")


def calendar_features(df: DataFrame, date_column: str = "usage_date") -> DataFrame:
    """Add the weekday (Monday is 0), day of the month, month, ISO week and a weekend flag."""
    weekday = F.weekday(date_column)
    return df.withColumns(
        {
            "day_of_week": weekday,
            "day_of_month": F.dayofmonth(date_column),
            "month": F.month(date_column),
            "week_of_year": F.weekofyear(date_column),
            "is_weekend": (weekday >= 5).cast("int"),
        }
    )


def _aggregate_daily_usage(costs: DataFrame) -> DataFrame:
    """Sum usage by service, region and date, so that a window over a time series has one row per day."""
    return (
        dated(costs)
        .groupBy(*_SERIES_KEYS, "usage_date")
        .agg(total(USAGE_COLUMN).alias("usage_amount"))
    )


def lag_features(costs: DataFrame, offsets: Sequence[int] = (1, 7)) -> DataFrame:
    """Return daily usage per series with a lag column for each calendar-day offset. Missing dates yield null lags."""
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy(F.unix_date("usage_date"))
    lags = {
        f"usage_lag_{days}d": F.max("usage_amount").over(
            series_window.rangeBetween(-days, -days)
        )
        for days in offsets
    }
    return _aggregate_daily_usage(costs).withColumns(lags)


def rolling_average(costs: DataFrame, window_size: int = 7) -> DataFrame:
    """Compute mean usage per series over a rolling window of ``window_size`` daily rows.

    The mean is null unless the window contains ``window_size`` non-null values.
    """
    rolling_window = (
        Window.partitionBy(*_SERIES_KEYS)
        .orderBy("usage_date")
        .rowsBetween(1 - window_size, 0)
    )
    mean = as_double(exact_sum("usage_amount", rolling_window)) / window_size
    is_full_window = F.count("usage_amount").over(rolling_window) == window_size
    return _aggregate_daily_usage(costs).withColumn(
        f"rolling_avg_{window_size}", F.when(is_full_window, mean)
    )


def region_share(daily_costs: DataFrame) -> DataFrame:
    """Compute each daily row's share of its region's total usage on that date.

    Totals are aggregated and joined back to avoid data skew: a window would send all of a high-volume
    region's rows for a date to a single task.
    """
    join_keys = ("usage_date", "region")
    usage = daily_costs.select(*COST_KEYS, USAGE_COLUMN)
    region_totals = usage.groupBy(*join_keys).agg(
        total(USAGE_COLUMN).alias("region_usage_amount")
    )
    share = safe_divide(F.col(USAGE_COLUMN), F.col("region_usage_amount"))
    return lookup_join(usage, region_totals, join_keys).withColumn("usage_share", share)


def filter_feature_rows(daily_costs: DataFrame) -> DataFrame:
    """Filter to valid model inputs: daily rows with a non-null date and finite cost and usage amounts."""
    return dated(daily_costs).filter(
        is_finite(F.col(COST_COLUMN)) & is_finite(F.col(USAGE_COLUMN))
    )


def split_recent(df: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(older, recent)``, where ``recent`` covers the ``days`` ending on the latest ``usage_date``."""
    max_epoch_day = df.agg(F.max(F.unix_date("usage_date"))).first()[0] or 0
    is_recent = F.col("usage_date") > F.date_from_unix_date(F.lit(max_epoch_day - days))
    return df.filter(~is_recent), df.filter(is_recent)


def assemble_numeric_features(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Add a ``features`` array of all numeric columns not in ``exclude``, in schema order.

    Raises ``ValueError`` if no numeric columns remain.
    """
    numeric_columns = [
        field.name
        for field in df.drop(*exclude).schema
        if isinstance(field.dataType, NumericType)
    ]
    if not numeric_columns:
        raise ValueError(
            f"No numeric features among the columns {', '.join(df.columns)}"
        )
    return df.withColumn(
        "features", F.array(*(F.col(name).cast("double") for name in numeric_columns))
    )
