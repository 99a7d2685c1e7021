"""Queries that combine billed costs, observed traffic and resource metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.jobs import backfill, reporting
from outfall.operators import attribution, flows
from outfall.plans.inputs import (
    load_billing_lines,
    load_cost_lines,
    compute_daily_costs,
    load_egress_traffic,
    load_flow_records,
    build_daily_cost_table,
    build_hourly_flow_table,
)
from outfall.sources.readers import concat_batches, load_table, table_path
from outfall.workspace import new_temp_path

MONTHLY_DASHBOARD_QUESTION = """
WITH costs AS (
    SELECT trunc(usage_date, 'month') AS month_start, service_code,
           CAST(sum(CAST(daily_egress_cost_usd AS DECIMAL(38, 12))) AS DOUBLE) AS total_cost_usd,
           count(DISTINCT nullif(resource_id, '')) AS resource_count
    FROM daily_egress_costs WHERE usage_date IS NOT NULL GROUP BY ALL
), traffic AS (
    SELECT trunc(flow_date, 'month') AS month_start, sum(total_egress_bytes) AS month_egress_bytes
    FROM hourly_egress_flows GROUP BY ALL
)
SELECT month_start, service_code, total_cost_usd, resource_count,
       max(total_cost_usd) OVER (
           PARTITION BY service_code ORDER BY 12 * year(month_start) + month(month_start)
           RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_month_cost_usd,
       month_egress_bytes
FROM costs LEFT JOIN traffic USING (month_start)
"""


def _load_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "network_interfaces")


def costs_with_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily cost row to the egress traffic totals for its date."""
    return attribution.join_costs_and_flows(
        compute_daily_costs(spark, data_dir), load_egress_traffic(spark, data_dir)
    )


def flows_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily egress traffic by the resource and application that own each network interface."""
    return attribution.flows_by_owner(
        load_egress_traffic(spark, data_dir), _load_interfaces(spark, data_dir)
    )


def cost_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed and observed egress per resource and day, keeping unmatched rows from both sides."""
    return attribution.reconcile_billed_and_observed(
        load_cost_lines(spark, data_dir),
        load_egress_traffic(spark, data_dir),
        _load_interfaces(spark, data_dir),
    )


def destination_cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate daily cost to external destinations by their share of each resource's traffic."""
    return attribution.cost_by_destination(
        load_cost_lines(spark, data_dir),
        load_egress_traffic(spark, data_dir),
        _load_interfaces(spark, data_dir),
    )


def resource_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every resource ID in billing, events and remediation requests into its name and type components."""
    return attribution.resource_id_parts(
        concat_batches(
            load_billing_lines(spark, data_dir).select(
                F.col("line_item_resource_id").alias("resource_id")
            ),
            load_table(spark, data_dir, "workflow_events").select("resource_id"),
            load_table(spark, data_dir, "remediation_requests").select("resource_id"),
        )
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cost and flow tables and return the data for the five standard charts."""
    cost_table = build_daily_cost_table(spark, data_dir)
    flow_table = build_hourly_flow_table(spark, data_dir)
    return reporting.build_report(
        spark, cost_table.path, flow_table.path, new_temp_path(spark, "report")
    )


def sql_monthly_dashboard(
    spark: SparkSession, data_dir: str, question: str = MONTHLY_DASHBOARD_QUESTION
) -> DataFrame:
    """Run a SQL query on the cost and flow views. Defaults to monthly cost per service with observed traffic."""
    reporting.register_views(
        {
            reporting.COSTS_VIEW: compute_daily_costs(spark, data_dir),
            reporting.FLOWS_VIEW: flows.hourly_egress_flows(
                load_flow_records(spark, data_dir)
            ),
        }
    )
    return spark.sql(question)


def date_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cost and flow tables in monthly batches and return source and stored row counts per date."""
    source_paths = (
        table_path(data_dir, name) for name in ("billing_line_items", "flow_logs")
    )
    return backfill.backfill_history(
        spark,
        *source_paths,
        new_temp_path(spark, "daily-costs"),
        new_temp_path(spark, "hourly-flows")
    )
