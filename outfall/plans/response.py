"""Root-cause analysis, triage and remediation planning for anomaly events."""

from pyspark.sql import DataFrame, SparkSession

from outfall.jobs import response
from outfall.operators import (
    context,
    followup,
    remediation,
    security_groups,
    settings,
    text_logs,
    triage,
)
from outfall.plans.costs import cost_outliers
from outfall.plans.inputs import (
    load_billing_lines,
    load_cost_lines,
    load_egress_traffic,
    load_flow_records,
    build_prompt_table,
    with_numeric_ids,
)
from outfall.sources.readers import load_table, read_input, table_path
from outfall.sources.schemas import CONFIG_HISTORY
from outfall.workspace import new_temp_path


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "workflow_events")


def _load_changes_and_calls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "config_history"), load_table(
        spark, data_dir, "audit_events"
    )


def recent_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest configuration changes to each anomaly's resource as of the event time."""
    return context.recent_config_changes(
        _load_events(spark, data_dir), load_table(spark, data_dir, "config_history")
    )


def recent_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest API calls on each anomaly's resource in the 24 hours up to the event time."""
    return context.recent_audit_events(
        _load_events(spark, data_dir), load_table(spark, data_dir, "audit_events")
    )


def cost_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's total daily cost for each anomaly's date and the two preceding days."""
    return context.cost_context(
        _load_events(spark, data_dir), load_billing_lines(spark, data_dir)
    )


def flow_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest egress flows from each anomaly's instance within an hour of the event time."""
    return context.flow_context(
        _load_events(spark, data_dir), load_flow_records(spark, data_dir)
    )


def anomaly_context_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each anomaly's recent configuration changes, API calls and costs as one text block."""
    history_df, audit_df = _load_changes_and_calls(spark, data_dir)
    events_df = context.with_context_text(
        _load_events(spark, data_dir),
        history_df,
        audit_df,
        load_billing_lines(spark, data_dir),
    )
    return events_df.select("event_id", "context_text")


def anomaly_log_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the largest flows and bucket requests within an hour of each anomaly as one block of log snippets."""
    requests_df = text_logs.parse_bucket_requests(
        load_table(spark, data_dir, "raw_log_files")
    )
    return context.log_snippets(
        _load_events(spark, data_dir), load_flow_records(spark, data_dir), requests_df
    )


def config_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings added, removed or modified by each recorded configuration change."""
    history_df = read_input(
        spark,
        table_path(data_dir, "config_history"),
        CONFIG_HISTORY,
        require=("configuration",),
    )
    return settings.diff_settings(history_df)


def analysis_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brief root-cause prompt for each event routed to analysis, as written by the prompt job."""
    return with_numeric_ids(build_prompt_table(spark, data_dir, "brief").read()).select(
        "event_id", "prompt"
    )


def outlier_change_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the configuration changes and API calls for each resource-day that is a high-cost outlier."""
    return context.change_evidence(
        cost_outliers(spark, data_dir), *_load_changes_and_calls(spark, data_dir)
    )


def triage_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the triage job and return the route, outcome and alert subject for each anomaly event."""
    work_dir = new_temp_path(spark, "triage")
    source_paths = (
        table_path(data_dir, name) for name in ("workflow_events", "security_groups")
    )
    outcomes_df = response.run_triage(
        spark,
        *source_paths,
        f"{work_dir}/actions",
        f"{work_dir}/queue",
        f"{work_dir}/outbox",
    )
    return with_numeric_ids(outcomes_df).select(
        "event_id", "anomaly_type", "resource_id", "route", "outcome", "subject"
    )


def remediation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the remediation planning job and return the status of each request."""
    work_dir = new_temp_path(spark, "remediation")
    source_paths = (
        table_path(data_dir, name)
        for name in ("remediation_requests", "security_groups")
    )
    plan_df = response.plan_remediation(
        spark, *source_paths, f"{work_dir}/actions", f"{work_dir}/outbox"
    )
    return plan_df.select(
        "request_id", "status", "target", "open_rules", "subject", "message"
    )


def remediation_cost_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare egress costs for each planned remediation's resources in the week before and after its request."""
    table_names = ("remediation_requests", "security_groups", "network_interfaces")
    requests_df, groups_df, interfaces_df = (
        load_table(spark, data_dir, name) for name in table_names
    )
    return followup.compare_remediation_costs(
        remediation.build_remediation_plan(requests_df, groups_df),
        interfaces_df,
        load_cost_lines(spark, data_dir),
    )


def public_access_block_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one public access block per reported bucket, deduplicating across events."""
    return triage.plan_public_access_blocks(
        load_table(spark, data_dir, "workflow_events")
    )


def open_ingress_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the security group rules that allow ingress from ``0.0.0.0/0``."""
    return security_groups.find_open_ingress_rules(
        load_table(spark, data_dir, "security_groups")
    )


def security_groups_after_revocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all security group rules after merging the requested revocations into a copy of the table."""
    groups_copy = response.copy_security_groups(
        spark, table_path(data_dir, "security_groups"), new_temp_path(spark, "groups")
    )
    return response.preview_revocations(
        spark, table_path(data_dir, "remediation_requests"), groups_copy.path
    )


def exposed_interface_egress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return egress totals for each interface with a security group open to the internet."""
    interfaces_df, groups_df = (
        load_table(spark, data_dir, name)
        for name in ("network_interfaces", "security_groups")
    )
    return security_groups.find_exposed_interfaces(
        interfaces_df, groups_df, load_egress_traffic(spark, data_dir)
    )


def indirect_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security group's hop count from the nearest group open to the internet."""
    return security_groups.find_indirect_exposure(
        load_table(spark, data_dir, "security_groups")
    )
