"""Queries for egress cost totals, breakdowns and alarms."""

from pyspark.sql import DataFrame, SparkSession

from outfall.jobs import aggregation
from outfall.operators import alarms, billing, cost_reports
from outfall.operators.billing import (
    COST_COLUMN,
    COST_KEYS,
    DAILY_COST_COLUMNS,
    USAGE_COLUMN,
)
from outfall.plans.inputs import (
    load_billing_lines,
    load_cost_lines,
    compute_daily_costs,
    build_daily_cost_table,
)
from outfall.sources.readers import load_table, table_path
from outfall.workspace import new_temp_path


def daily_egress_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily egress cost and usage per resource, as written by the billing job."""
    return build_daily_cost_table(spark, data_dir).read().select(*DAILY_COST_COLUMNS)


def prefixed_egress_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily egress cost including region-prefixed usage types, which exact matching misses."""
    daily_costs = billing.daily_egress_costs(
        load_billing_lines(spark, data_dir), allow_region_prefix=True
    )
    return billing.split_region_prefix(daily_costs).select(
        *COST_KEYS, "base_usage_type", "region_prefix", COST_COLUMN, USAGE_COLUMN
    )


def daily_costs_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily egress cost with the application tag as an additional grouping key."""
    return billing.daily_egress_costs(
        load_billing_lines(spark, data_dir), extra_keys=["application"]
    )


def billing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items with unparseable timestamps or amounts in each billing delivery."""
    source_path = table_path(data_dir, "billing_line_items")
    return aggregation.validate_billing(
        spark, source_path, new_temp_path(spark, "bad-lines")
    )


def refresh_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cost table after overwriting the dates covered by billing restatements."""
    table = build_daily_cost_table(spark, data_dir)
    aggregation.apply_restatements(
        spark, table_path(data_dir, "billing_restatements"), table.path
    )
    return table.read().select(*DAILY_COST_COLUMNS)


def restatement_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cost rows added, removed or repriced by billing restatements."""
    restatements = load_table(spark, data_dir, "billing_restatements")
    return billing.restatement_deltas(load_billing_lines(spark, data_dir), restatements)


def daily_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum egress cost and usage per day."""
    return cost_reports.daily_cost_trend(load_cost_lines(spark, data_dir))


def cost_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's egress cost and its share of the total."""
    return cost_reports.cost_by_service(load_cost_lines(spark, data_dir))


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate egress cost by service, region, usage type, application and resource for dashboards."""
    return cost_reports.cost_breakdown(load_cost_lines(spark, data_dir))


def daily_cost_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily blended cost across all usage, with subtotals per service and usage type."""
    return cost_reports.daily_cost_snapshot(load_billing_lines(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten resources with the highest egress cost."""
    return cost_reports.top_spenders(load_cost_lines(spark, data_dir))


def cost_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each service's egress cost by day of week and hour of day."""
    return cost_reports.cost_seasonality(load_cost_lines(spark, data_dir))


def cost_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for daily per-resource egress costs."""
    return cost_reports.cost_distribution(compute_daily_costs(spark, data_dir))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily per-resource egress costs that fall outside the box plot (IQR) fences."""
    return cost_reports.cost_outliers(compute_daily_costs(spark, data_dir))


def approx_cost_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of daily egress cost per service and region."""
    return cost_reports.approximate_cost_quartiles(compute_daily_costs(spark, data_dir))


def resource_baseline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a resource's cost exceeded five times its trailing average."""
    return cost_reports.baseline_spikes(load_cost_lines(spark, data_dir))


def daily_cost_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each account's daily compute egress cost against the fixed alarm threshold."""
    return alarms.cost_alarm(load_billing_lines(spark, data_dir))


def alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account's cost alarm triggered or cleared."""
    return alarms.alarm_transitions(daily_cost_alarm(spark, data_dir))
