"""Declared schemas of the raw inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class InputSchema:
    """Expected schema of an input source.

    ``optional`` columns are read as null when missing from the source; all others are required. ``aliases``
    maps a column to an alternative source column name. If the source has the ``date_partition`` column,
    its value must match each row's date.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    date_partition: str | None = None

    def needed(self, require: Sequence[str] = ()) -> list[str]:
        """Return the required columns, plus any optional columns listed in ``require``."""
        return [
            name
            for name in self.columns
            if name not in self.optional or name in require
        ]


BILLING = InputSchema(
    "billing lines",
    {
        "line_item_usage_account_id": "string",
        "line_item_usage_start_date": "string",
        "line_item_usage_end_date": "string",
        "line_item_usage_type": "string",
        "line_item_unblended_cost": "string",
        "line_item_blended_cost": "string",
        "line_item_usage_amount": "string",
        "product_servicecode": "string",
        "product_region": "string",
        "line_item_resource_id": "string",
        "resource_tags_user_application": "string",
        "delivered_at": "timestamp",
    },
    optional=(
        "line_item_usage_account_id",
        "line_item_usage_end_date",
        "line_item_blended_cost",
        "resource_tags_user_application",
        "delivered_at",
    ),
    date_partition="usage_date",
)

# Optional billing columns that are required by account-level cost jobs.
ACCOUNT_COST_COLUMNS = ("line_item_usage_account_id", "line_item_blended_cost")

FLOW_LOGS = InputSchema(
    "flow records",
    {
        "interface_id": "string",
        "version": "int",
        "account_id": "string",
        "srcaddr": "string",
        "dstaddr": "string",
        "srcport": "int",
        "dstport": "int",
        "protocol": "int",
        "bytes": "bigint",
        "packets": "bigint",
        "start_epoch": "bigint",
        "end_epoch": "bigint",
        "action": "string",
        "log_status": "string",
        "vpc_id": "string",
        "subnet_id": "string",
        "instance_id": "string",
        "tcp_flags": "int",
        "type": "string",
        "pkt_srcaddr": "string",
        "pkt_dstaddr": "string",
        "region": "string",
        "delivered_at": "timestamp",
    },
    optional=(
        "version",
        "account_id",
        "srcport",
        "end_epoch",
        "log_status",
        "subnet_id",
        "tcp_flags",
        "type",
        "pkt_srcaddr",
        "pkt_dstaddr",
        "region",
        "delivered_at",
    ),
    aliases={"start_epoch": "start", "end_epoch": "end"},
    date_partition="flow_date",
)

LOG_FILES = InputSchema(
    "log files", {"object_key": "string", "delivered_at": "timestamp", "body": "string"}
)

NETWORK_INTERFACES = InputSchema(
    "network interfaces",
    {
        "interface_id": "string",
        "resource_id": "string",
        "application": "string",
        "vpc_id": "string",
        "private_ip": "string",
        "group_ids": "array<string>",
    },
    optional=("vpc_id", "private_ip"),
)

VPC_RANGES = InputSchema("network ranges", {"vpc_id": "string", "cidr": "string"})

PERMISSION = "struct<protocol:string,from_port:int,to_port:int,cidrs:array<string>,source_groups:array<string>>"

SECURITY_GROUPS = InputSchema(
    "security groups",
    {"group_id": "string", "vpc_id": "string", "permissions": f"array<{PERMISSION}>"},
    optional=("vpc_id",),
)

CONFIG_HISTORY = InputSchema(
    "configuration changes",
    {
        "change_id": "bigint",
        "resource_id": "string",
        "capture_time": "timestamp",
        "change_type": "string",
        "status": "string",
        "configuration": "string",
    },
    optional=("configuration",),
)

AUDIT_EVENTS = InputSchema(
    "API calls",
    {
        "audit_id": "bigint",
        "resource_name": "string",
        "event_time": "timestamp",
        "event_name": "string",
        "username": "string",
    },
)

WORKFLOW_EVENTS = InputSchema(
    "anomaly events",
    {
        "event_id": "bigint",
        "account_id": "string",
        "anomaly_type": "string",
        "resource_id": "string",
        "cost_impact": "double",
        "event_time": "timestamp",
        "details": "string",
    },
    optional=("account_id", "cost_impact", "details"),
)

# Input schema for the response jobs. Monitors emit numeric event IDs and the detector emits string IDs,
# so a string column is used to support both.
ANY_EVENTS = replace(
    WORKFLOW_EVENTS, columns={**WORKFLOW_EVENTS.columns, "event_id": "string"}
)

REMEDIATION_REQUESTS = InputSchema(
    "remediation requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "action": "string",
        "resource_id": "string",
        "details": "string",
    },
    optional=("requested_at", "details"),
)

RESOURCE_CHANGES = InputSchema(
    "planned resources",
    {
        "plan_id": "string",
        "account_id": "string",
        "address": "string",
        "type": "string",
        "actions": "array<string>",
        "after": "string",
    },
    optional=("account_id",),
)

# Input tables in a data directory, each stored as <name>.parquet.
TABLES = {
    "billing_line_items": BILLING,
    "billing_restatements": BILLING,
    "flow_logs": FLOW_LOGS,
    "raw_log_files": LOG_FILES,
    "network_interfaces": NETWORK_INTERFACES,
    "vpc_cidrs": VPC_RANGES,
    "security_groups": SECURITY_GROUPS,
    "config_history": CONFIG_HISTORY,
    "audit_events": AUDIT_EVENTS,
    "workflow_events": WORKFLOW_EVENTS,
    "remediation_requests": REMEDIATION_REQUESTS,
    "resource_changes": RESOURCE_CHANGES,
}
