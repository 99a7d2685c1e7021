"""Backfill the daily cost and hourly flow tables month by month and reconcile each date against the source."""

import calendar
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.functions.amounts import total
from outfall.functions.times import DateRange, billing_date, epoch_date
from outfall.jobs.aggregation import build_daily_costs, build_hourly_flows
from outfall.operators.billing import COST_COLUMN, EGRESS_USAGE_TYPES
from outfall.operators.flows import BYTES_COLUMN, is_egress
from outfall.sources import stores
from outfall.sources.readers import concat_batches, read_billing, read_flow_logs
from outfall.workspace import materialize


def _build_by_month(
    df: DataFrame,
    date_col: Column,
    egress_filter: Column,
    build: Callable[[DateRange], object],
) -> DataFrame:
    """Call ``build`` for each month with source rows, and return the month bounds and source row counts per date."""
    counts = materialize(
        df.groupBy(date_col.alias("data_date"))
        .agg(
            F.count("*").alias("source_count"),
            F.count_if(egress_filter).alias("egress_count"),
        )
        .filter("data_date IS NOT NULL")
    )
    for year, month in sorted(
        counts.select(F.year("data_date"), F.month("data_date")).distinct().collect()
    ):
        build(
            DateRange(
                date(year, month, 1),
                date(year, month, calendar.monthrange(year, month)[1]),
            )
        )
    month_bounds = F.trunc("data_date", "month").alias("range_start"), F.last_day(
        "data_date"
    ).alias("range_end")
    return counts.select("data_date", *month_bounds, "source_count", "egress_count")


def _reconcile_counts(
    job: str, counts: DataFrame, target_df: DataFrame, date_col: str, measure: Column
) -> DataFrame:
    totals = target_df.groupBy(F.col(date_col).alias("data_date")).agg(
        F.count("*").alias("stored_count"), measure
    )
    return (
        counts.join(totals, "data_date", "left")
        .fillna(0, "stored_count")
        .select(F.lit(job).alias("job"), "*")
    )


def backfill_history(
    spark: SparkSession,
    billing: str,
    flow_logs: str,
    daily_costs: str,
    hourly_flows: str,
) -> DataFrame:
    """Backfill daily costs and hourly flows one calendar month at a time, and reconcile each date against the source.

    If the source is partitioned or sorted by date, each monthly run scans only that month.
    """
    cost_counts = _build_by_month(
        read_billing(spark, billing),
        billing_date(F.col("line_item_usage_start_date")),
        F.col("line_item_usage_type").isin(*EGRESS_USAGE_TYPES),
        lambda month: build_daily_costs(spark, billing, daily_costs, dates=month),
    )
    flow_counts = _build_by_month(
        read_flow_logs(spark, flow_logs),
        epoch_date(F.col("start_epoch")),
        is_egress(),
        lambda month: build_hourly_flows(spark, flow_logs, hourly_flows, dates=month),
    )
    costs = stores.DAILY_COSTS.at(spark, daily_costs).read()
    flows = stores.HOURLY_FLOWS.at(spark, hourly_flows).read()
    return concat_batches(
        _reconcile_counts(
            "costs",
            cost_counts,
            costs,
            "usage_date",
            total(COST_COLUMN).alias("stored_cost_usd"),
        ),
        _reconcile_counts(
            "flows",
            flow_counts,
            flows,
            "flow_date",
            F.sum(BYTES_COLUMN).alias("stored_bytes"),
        ),
    )
