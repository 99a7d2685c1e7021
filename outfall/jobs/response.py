"""Jobs that write plans and alerts for anomaly events and remediation requests, without modifying live resources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.operators import alerts, remediation, security_groups, triage
from outfall.operators.context import deduplicate_events
from outfall.sources import stores
from outfall.sources.readers import read_input
from outfall.sources.schemas import ANY_EVENTS, REMEDIATION_REQUESTS, SECURITY_GROUPS
from outfall.sources.tables import StoredTable
from outfall.workspace import materialize


def run_triage(
    spark: SparkSession, events: str, groups: str, actions: str, queue: str, outbox: str
) -> DataFrame:
    """Route each anomaly event to remediation planning, the analysis queue or manual review, and write alerts."""
    unique_events = deduplicate_events(read_input(spark, events, ANY_EVENTS))
    outcomes = materialize(
        triage.triage(unique_events, read_input(spark, groups, SECURITY_GROUPS))
    )
    outcomes = alerts.with_origin(outcomes, "triage", "event_id", "event_time")
    stores.PLANNED_ACTIONS.at(spark, actions).append_new(
        remediation.get_planned_actions(outcomes)
    )
    stores.ANALYSIS_QUEUE.at(spark, queue).append_new(
        outcomes.filter(F.col("route") == triage.ANALYZE)
    )
    stores.OUTBOX.at(spark, outbox).append_new(alerts.build_outbox_rows(outcomes))
    return outcomes


def plan_remediation(
    spark: SparkSession, requests: str, groups: str, actions: str, outbox: str
) -> DataFrame:
    """Validate remediation requests and write the planned bucket access blocks, rule revocations and alerts."""
    unique_requests = read_input(spark, requests, REMEDIATION_REQUESTS).dropDuplicates(
        ["request_id"]
    )
    plan = materialize(
        remediation.build_remediation_plan(
            unique_requests, read_input(spark, groups, SECURITY_GROUPS)
        )
    )
    plan = alerts.with_origin(plan, "remediation", "request_id", "requested_at")
    notifications = plan.withColumns(
        {
            "route": F.col("action"),
            "outcome": F.col("status"),
            "message": alerts.append_details(F.col("message")),
        }
    )
    stores.PLANNED_ACTIONS.at(spark, actions).append_new(
        remediation.get_planned_actions(plan)
    )
    stores.OUTBOX.at(spark, outbox).append_new(alerts.build_outbox_rows(notifications))
    return plan


def copy_security_groups(spark: SparkSession, groups: str, copy: str) -> StoredTable:
    """Copy the security groups to a new folder for previewing revocations."""
    table = stores.SECURITY_GROUPS.at(spark, copy)
    if table.exists():
        raise ValueError(f"There is a copy in {copy} already")
    table.write(read_input(spark, groups, SECURITY_GROUPS))
    return table


def preview_revocations(spark: SparkSession, requests: str, copy: str) -> DataFrame:
    """Revoke the open CIDR ranges of the requested security groups in the stored copy.

    Returns every permission in the copy as it was before this run, with the effect the run had on it.
    """
    table = stores.SECURITY_GROUPS.at(spark, copy)
    table.recover()
    target_groups = remediation.get_target_groups(
        read_input(spark, requests, REMEDIATION_REQUESTS)
    )
    effects = materialize(
        security_groups.revocation_effects(table.read(), target_groups)
    )
    changed_partitions = table.partitions_of(effects.filter("effect != 'unchanged'"))
    table.rewrite(
        changed_partitions,
        lambda df: security_groups.revoke_open_ranges(df, target_groups),
    )
    return effects
