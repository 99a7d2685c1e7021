"""Input loading and preparation helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from outfall.jobs import aggregation, analysis, training
from outfall.operators import billing, features, flows
from outfall.sources.readers import load_table, table_path
from outfall.sources.tables import StoredTable
from outfall.workspace import materialize, new_temp_path


def load_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw billing line items."""
    return load_table(spark, data_dir, "billing_line_items")


def load_cost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the egress line items with typed columns."""
    return billing.egress_costs(load_billing_lines(spark, data_dir))


def compute_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily egress costs without writing them to a table."""
    return billing.daily_egress_costs(load_billing_lines(spark, data_dir))


def build_daily_cost_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Run the billing job to build the daily cost table in a new temporary directory."""
    source_path = table_path(data_dir, "billing_line_items")
    return aggregation.build_daily_costs(
        spark, source_path, new_temp_path(spark, "daily-costs")
    )


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter daily costs to valid model input rows and materialize the result."""
    return materialize(
        features.filter_feature_rows(compute_daily_costs(spark, data_dir))
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, target_path: str
) -> StoredTable:
    """Run the billing and feature jobs to build the feature table under ``target_path``."""
    return training.build_features(
        spark, build_daily_cost_table(spark, data_dir).path, target_path
    )


def load_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw flow log records."""
    return load_table(spark, data_dir, "flow_logs")


def load_egress_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the egress flow records, projected to the hourly flow table's columns."""
    return flows.egress_traffic(load_flow_records(spark, data_dir))


def build_hourly_flow_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Run the flow aggregation job to build the hourly flow table in a new temporary directory."""
    return aggregation.build_hourly_flows(
        spark, table_path(data_dir, "flow_logs"), new_temp_path(spark, "hourly-flows")
    )


def with_numeric_ids(events_df: DataFrame) -> DataFrame:
    """Cast ``event_id`` back to long to match the source data, since jobs store it as a string."""
    return events_df.withColumn("event_id", events_df["event_id"].cast("long"))


def build_prompt_table(
    spark: SparkSession, data_dir: str, template: str
) -> StoredTable:
    """Run the prompt job to build the prompt table in a new temporary directory."""
    table_names = (
        "workflow_events",
        "config_history",
        "audit_events",
        "billing_line_items",
    )
    source_paths = (table_path(data_dir, name) for name in table_names)
    return analysis.build_prompts(
        spark, *source_paths, new_temp_path(spark, "prompts"), template
    )
