"""Storage layouts of all tables maintained by the jobs.

High-volume tables are partitioned by day or hour. Alerts and actions are much smaller and are partitioned by month.
Tables without a time dimension are partitioned by a hash bucket of their key.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from outfall.functions.amounts import EXACT_SUM_TYPE, total
from outfall.functions.times import epoch_date, epoch_hour, utc_date, utc_month
from outfall.operators.billing import COST_COLUMN, COST_KEYS, USAGE_COLUMN
from outfall.operators.flows import (
    BYTES_COLUMN,
    DIGEST_COLUMNS,
    FLOW_KEYS,
    MEASURE_COLUMNS,
    sums,
)
from outfall.operators.remediation import PUBLIC_ACCESS_FLAGS
from outfall.operators.text_logs import REQUEST_COLUMNS, folder_date, parent_folder
from outfall.operators.traffic_reports import sighting_span
from outfall.sources import schemas
from outfall.sources.schemas import InputSchema, to_ddl
from outfall.sources.tables import TableLayout

BUCKETS = 16


def _bucket_partition(
    *columns: str, buckets: int = BUCKETS
) -> dict[str, Callable[[], Column]]:
    return {"bucket": lambda: F.pmod(F.xxhash64(*columns), buckets)}


def _month_partition(column: str) -> dict[str, Callable[[], Column]]:
    return {"month": lambda: utc_month(F.col(column))}


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


def _max_processing_timestamp() -> Column:
    return F.max("processing_timestamp").alias("processing_timestamp")


# Billing

BILLING_LINES = TableLayout(
    _columns_of_type("string", "source_file", "account_id", "application", *COST_KEYS)
    | {"usage_date": "date", "usage_hour": "int", "delivered_at": "timestamp"}
    | _columns_of_type("double", "unblended_cost", "blended_cost", "usage_amount"),
    key=(),
    partition_by=("usage_date",),
)

DAILY_COST_TYPES = _columns_of_type("string", *COST_KEYS) | {
    "usage_date": "date",
    COST_COLUMN: "double",
    USAGE_COLUMN: "double",
}

DAILY_COST_ROWS = InputSchema("daily cost rows", DAILY_COST_TYPES)

DAILY_COSTS = TableLayout(
    DAILY_COST_TYPES | {"processing_timestamp": "timestamp"},
    key=COST_KEYS,
    partition_by=("usage_date",),
    order_by=("service_code", "usage_type"),
    merge=lambda: [
        total(COST_COLUMN).alias(COST_COLUMN),
        total(USAGE_COLUMN).alias(USAGE_COLUMN),
        _max_processing_timestamp(),
    ],
)

REPORT_TOTALS = TableLayout(
    DAILY_COST_TYPES | {"delivered_at": "timestamp", "line_count": "bigint"},
    key=(*COST_KEYS, "delivered_at"),
    partition_by=("usage_date",),
)

INVALID_BILLING_LINES = TableLayout(
    {**schemas.BILLING.columns, "reasons": "array<string>", "delivery": "bigint"},
    key=(),
    partition_by=("delivery",),
    derived={"delivery": lambda: F.unix_micros("delivered_at")},
)

ALARM_STATES = TableLayout(
    {
        "account_id": "string",
        "usage_date": "date",
        "blended_cost": EXACT_SUM_TYPE,
        "blended_cost_usd": "double",
        "state": "string",
        "is_transition": "boolean",
    },
    key=("account_id", "usage_date"),
    partition_by=("usage_date",),
)

ALARM_NOTIFICATIONS = TableLayout(
    {
        "delivered_at": "timestamp",
        "account_id": "string",
        "usage_date": "date",
        "notice": "string",
        "state": "string",
        "blended_cost_usd": "double",
        "is_revision": "boolean",
        "month": "date",
    },
    key=("delivered_at", "account_id", "usage_date"),
    partition_by=("month",),
    derived=_month_partition("delivered_at"),
)

# Flows

HOURLY_FLOWS = TableLayout(
    _columns_of_type("string", *FLOW_KEYS)
    | {
        "flow_date": "date",
        "flow_hour": "int",
        "destination_port": "int",
        "protocol": "int",
    }
    | _columns_of_type("bigint", *MEASURE_COLUMNS)
    | {"processing_timestamp": "timestamp"}
    | _columns_of_type("int", "year", "month", "day", "hour"),
    key=FLOW_KEYS,
    partition_by=("year", "month", "day", "hour"),
    derived={
        "year": lambda: F.year("flow_date"),
        "month": lambda: F.month("flow_date"),
        "day": lambda: F.dayofmonth("flow_date"),
        "hour": lambda: F.col("flow_hour"),
    },
    order_by=(BYTES_COLUMN,),
    merge=lambda: [*sums(*MEASURE_COLUMNS), _max_processing_timestamp()],
)

# The portion of each total that was backfilled after the stream closed the hourly window.
MISSED_MEASURES = ("missed_bytes", "missed_packets", "missed_count")
WINDOWED_FLOWS = replace(
    HOURLY_FLOWS,
    columns=HOURLY_FLOWS.columns | _columns_of_type("bigint", *MISSED_MEASURES),
    merge=lambda: [
        *sums(*MEASURE_COLUMNS, *MISSED_MEASURES),
        _max_processing_timestamp(),
    ],
)

LATE_FLOW_RECORDS = TableLayout(
    {**schemas.FLOW_LOGS.columns, "flow_date": "date"},
    key=(),
    partition_by=("flow_date",),
    derived={"flow_date": lambda: epoch_date(F.col("start_epoch"))},
)

UNIQUE_FLOW_RECORDS = TableLayout(
    LATE_FLOW_RECORDS.columns
    | _columns_of_type("bigint", *DIGEST_COLUMNS)
    | {"other_columns": "string", "flow_hour": "int"},
    key=DIGEST_COLUMNS,
    partition_by=("flow_date", "flow_hour"),
    derived=LATE_FLOW_RECORDS.derived
    | {"flow_hour": lambda: epoch_hour(F.col("start_epoch"))},
)

DELIVERY_STATS = TableLayout(
    {
        "hour_start": "timestamp",
        "delivered_count": "bigint",
        "delivered_egress_bytes": "bigint",
        "month": "date",
    },
    key=(),
    partition_by=("month",),
    derived=_month_partition("hour_start"),
)

TEXT_FLOW_RECORDS = TableLayout(
    {
        "object_key": "string",
        "line_no": "int",
        **schemas.FLOW_LOGS.columns,
        "folder_date": "date",
    },
    key=("object_key", "line_no"),
    partition_by=("folder_date",),
    derived={"folder_date": lambda: folder_date(parent_folder(F.col("object_key")))},
)

_LOG_LINE_COLUMNS = {
    "object_key": "string",
    "line_no": "int",
    "log_kind": "string",
    "folder_date": "date",
}

QUARANTINED_LINES = replace(
    TEXT_FLOW_RECORDS,
    columns=_LOG_LINE_COLUMNS | _columns_of_type("string", "line", "reason"),
)

ACCESS_REQUESTS = replace(
    TEXT_FLOW_RECORDS, columns=_LOG_LINE_COLUMNS | REQUEST_COLUMNS
)

LOG_CATALOG = TableLayout(
    {
        "folder": "string",
        "folder_date": "date",
        "file_count": "bigint",
        "record_count": "bigint",
        "layout_count": "int",
        "field_names": "string",
        "month": "date",
    },
    key=("folder",),
    partition_by=("month",),
    derived={"month": lambda: F.trunc("folder_date", "month")},
)

KNOWN_DESTINATIONS = TableLayout(
    {
        "vpc_id": "string",
        "destination_ip": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "first_interface_id": "string",
        "bucket": "int",
    },
    key=("vpc_id", "destination_ip"),
    partition_by=("bucket",),
    derived=_bucket_partition("vpc_id", "destination_ip"),
    merge=sighting_span,
)


def known_destinations_layout(buckets: int) -> TableLayout:
    """Return the layout for writing known destinations. Reads do not need the bucket count."""
    return replace(
        KNOWN_DESTINATIONS,
        derived=_bucket_partition(*KNOWN_DESTINATIONS.key, buckets=buckets),
    )


# Detection

FEATURES = TableLayout(
    DAILY_COST_TYPES | {"features": "array<double>"},
    key=COST_KEYS,
    partition_by=("usage_date",),
)

SCORES = TableLayout(
    DAILY_COST_TYPES
    | {"raw_score": "double", "anomaly_score": "double", "is_anomaly": "int"},
    key=COST_KEYS,
    partition_by=("usage_date",),
)

ANOMALY_EVENTS = TableLayout(
    _columns_of_type("string", "event_id", "anomaly_type", "resource_id")
    | _columns_of_type("double", "cost_impact", "anomaly_score")
    | {
        "event_time": "timestamp",
        "details": f"struct<{to_ddl(SCORES.columns)}>",
        "month": "date",
    },
    key=("event_id",),
    partition_by=("month",),
    derived=_month_partition("event_time"),
)

_CHANGES_TYPE = "array<struct<change_id bigint, capture_time timestamp, change_type string, status string>>"
_CALLS_TYPE = "array<struct<audit_id bigint, call_time timestamp, event_name string, username string>>"

ROUTED_ANOMALIES = replace(
    ANOMALY_EVENTS,
    columns=ANOMALY_EVENTS.columns
    | {"route": "string", "changes": _CHANGES_TYPE, "calls": _CALLS_TYPE},
)

EXPLAINED_ANOMALIES = replace(
    ANOMALY_EVENTS,
    columns=ANOMALY_EVENTS.columns
    | _columns_of_type("string", "route", "account_id", "context_text", "snippet_text"),
)

# Response

_ORIGIN_COLUMNS = {"origin": "string", "origin_id": "string", "raised_at": "timestamp"}

OUTBOX = TableLayout(
    {"alert_id": "string"}
    | _ORIGIN_COLUMNS
    | _columns_of_type("string", "route", "outcome", "subject", "message")
    | {"month": "date"},
    key=("alert_id",),
    partition_by=("month",),
    derived=_month_partition("raised_at"),
)

PLANNED_ACTIONS = TableLayout(
    _ORIGIN_COLUMNS
    | {
        "action": "string",
        "target": "string",
        "public_access_block": f"struct<{to_ddl(_columns_of_type('boolean', *PUBLIC_ACCESS_FLAGS))}>",
        "revocations": "array<struct<rule_index int, protocol string, from_port int, to_port int, other_ranges int>>",
        "month": "date",
    },
    key=("origin", "origin_id"),
    partition_by=("month",),
    derived=_month_partition("raised_at"),
)


def _event_layout(columns: dict[str, str]) -> TableLayout:
    base_columns = {"event_id": "string", "event_time": "timestamp", "month": "date"}
    return TableLayout(
        base_columns | columns,
        key=("event_id",),
        partition_by=("month",),
        derived=_month_partition("event_time"),
    )


ANALYSIS_QUEUE = _event_layout(dict(schemas.ANY_EVENTS.columns))
PROMPTS = _event_layout({"prompt": "string"})
NARRATIVES = _event_layout({"analysis": "string", "error": "string"})

API_CALLS = TableLayout(
    {**schemas.AUDIT_EVENTS.columns, "day": "date"},
    key=("audit_id",),
    partition_by=("day",),
    derived={"day": lambda: utc_date(F.col("event_time"))},
)

CALL_CONTEXT = replace(
    API_CALLS,
    columns={
        "event_id": "string",
        "resource_id": "string",
        "event_time": "timestamp",
        "calls": _CALLS_TYPE,
        "day": "date",
    },
    key=("event_id",),
)

SECURITY_GROUPS = TableLayout(
    {**schemas.SECURITY_GROUPS.columns, "bucket": "int"},
    key=("group_id",),
    partition_by=("bucket",),
    derived=_bucket_partition("group_id"),
)
