"""Data points for the standard charts, as rows of ``section``, ``label`` and ``value``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.functions.times import format_utc_timestamp
from outfall.operators import cost_reports, traffic_reports
from outfall.operators.flows import BYTES_COLUMN

_BOX_PLOT_STATS = ["whisker_low", "q1", "median", "q3", "whisker_high"]


def _to_chart_points(
    df: DataFrame, section: str, label: Column, value_column: str
) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        label.cast("string").alias("label"),
        F.col(value_column).cast("double").alias("value"),
    )


def cost_charts(daily_costs: DataFrame) -> DataFrame:
    """Return chart points for cost per day, cost per service and the daily cost box plot. Empty input yields no rows."""
    box_stats = cost_reports.cost_distribution(daily_costs).filter(
        F.lit(not daily_costs.isEmpty())
    )
    return (
        _to_chart_points(
            cost_reports.daily_cost_trend(daily_costs),
            "daily_cost",
            F.col("usage_date"),
            "total_cost_usd",
        )
        .union(
            _to_chart_points(
                cost_reports.cost_by_service(daily_costs),
                "service_cost",
                F.col("service_code"),
                "total_cost_usd",
            )
        )
        .union(
            _to_chart_points(
                box_stats.unpivot([], _BOX_PLOT_STATS, "figure", "usd"),
                "cost_box",
                F.col("figure"),
                "usd",
            )
        )
    )


def traffic_charts(hourly_traffic: DataFrame) -> DataFrame:
    """Return chart points for bytes per hour and the top destinations."""
    hour_label = F.substring_index(format_utc_timestamp(F.col("hour_start")), ":", 2)
    return _to_chart_points(
        traffic_reports.hourly_bytes_trend(hourly_traffic),
        "hourly_bytes",
        hour_label,
        BYTES_COLUMN,
    ).union(
        _to_chart_points(
            traffic_reports.top_destinations(hourly_traffic),
            "top_destination",
            F.col("destination_ip"),
            BYTES_COLUMN,
        )
    )
